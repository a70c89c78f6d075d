"""Language identification in two steps: first the language family, then the language within it.

Texts are described by their hashed byte n-grams, so no word list or alphabet is built in. Both steps
decide by one-versus-one linear support vector machines: every two candidates have one of their own, and
the candidate that wins most of its duels is taken. Close relatives are thus told apart by a machine
that has seen only them.

The machines are trained on a bounded sample of labelled texts; every text is predicted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import svm
from gridcast.llm.arrow import text_bytes, text_column
from gridcast.session import ship_package

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk tr uz".split(),
}
PLACES = 4096          # hashed n-grams
LONGEST = 3            # bytes of an n-gram
SCALE = 30.0           # brings the rows of n-gram shares to about unit length
TRAINING_TEXTS = 3000  # expected size of the training sample, shared equally by the languages
BYTES_AT_ONCE = 2_000_000
UNKNOWN = "und"


def profiles(texts: pa.Array) -> np.ndarray:
    """One row per text: the share of each hashed n-gram in the lower-cased text."""
    offsets, data = text_bytes(pc.utf8_lower(texts))
    rows = np.zeros((len(texts), PLACES), np.float32)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for begin in range(start, end, BYTES_AT_ONCE):  # a very long text in parts that overlap
            part = data[begin:min(end, begin + BYTES_AT_ONCE + LONGEST - 1)].astype(np.uint32)
            gram = np.zeros(len(part), np.uint32)
            for n in range(min(LONGEST, len(part))):
                gram = (gram[:len(part) - n] + part[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
                rows[i] += np.bincount((gram[:BYTES_AT_ONCE] >> np.uint32(20)), minlength=PLACES)
    total = rows.sum(axis=1, keepdims=True)
    return rows * (SCALE / np.maximum(total, 1))


@dataclass
class Duels:
    """One-versus-one machines between names."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Duels:
        duels = cls(sorted(set(labels)))
        for a, b in combinations(range(len(duels.names)), 2):
            either = np.isin(labels, [duels.names[a], duels.names[b]])
            found = svm.fit(rows[either], labels[either] == duels.names[a])
            duels.pairs.append((a, b))
            duels.weights = found[:, None] if duels.weights is None else np.column_stack([duels.weights, found])
        return duels

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of each row, and how surely: 0.5 to 1 by its closest duel. Equal numbers of won duels
        are decided by the margins, then by name."""
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.weights[:-1] + self.weights[-1]
        wins, closest = np.zeros((len(rows), len(self.names))), np.full((len(rows), len(self.names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, name] += (margin > 0) + 0.001 * np.tanh(margin)
                closest[:, name] = np.minimum(closest[:, name], margin)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * np.clip(closest[np.arange(len(rows)), best], 0, 50)))


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        rows = profiles(texts)
        family, score = self.families.decide(rows)
        names = np.full(len(rows), UNKNOWN, object)
        for i, name in enumerate(self.families.names):
            own = family == i
            best, sure = self.languages[name].decide(rows[own])
            names[own] = np.array(self.languages[name].names, object)[best]
            score[own] = np.minimum(score[own], sure)
        return names.tolist(), score


def train(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          families: dict[str, list[str]] | None = None) -> LanguageModel | None:
    """Fit on the rows of ``df`` that have a text with a letter and a language; None without any.

    About TRAINING_TEXTS of them are used, chosen by a hash of ``key``, equally many for each language.
    """
    ship_package(df.sparkSession)
    labelled = df.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(key), F.lit(1_000_000)).alias("draw"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    chosen = F.lit(False)
    for name, n in counts.items():
        chosen = chosen | ((F.col("lang") == name) & (F.col("draw") < 1_000_000 * TRAINING_TEXTS / len(counts) / n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in profiles(text_column(batch, "text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "profile"])

    sample = labelled.where(chosen).select("lang", "text").mapInArrow(run, "lang string, profile binary").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("profile", "ascending")])
    labels = np.array(sample.column("lang").to_pylist(), object)
    rows = np.frombuffer(b"".join(sample.column("profile").to_pylist()), np.float32).reshape(-1, PLACES)
    if not len(rows):
        return None
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    family = np.array([family_of.get(code, code) for code in labels], object)
    return LanguageModel(Duels.fit(rows, family),
                         {name: Duels.fit(rows[family == name], labels[family == name]) for name in set(family)})


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang_pred",
             score: str = "lang_score") -> DataFrame:
    """Add the predicted language of each text and a score from 0 to 1.

    A text that is null or has no letter, and every text without a model, gets "und" and 0. All rows
    and all other columns stay; the two new columns replace columns of those names. Equal texts get
    equal results.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # PLACES weights for each pair of languages
    rows = df.drop(language, score)
    names = rows.columns
    ready = rows.withColumn("__letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("__letters").to_numpy(zero_copy_only=False) & (shared.value is not None)
            found, sure = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if known.any():
                found, sure = shared.value.predict(text_column(batch, text))
                found, sure = [f if k else UNKNOWN for f, k in zip(found, known)], np.where(known, sure, 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found, pa.string()),
                                              pa.array(sure)], [*names, language, score])

    schema = rows.withColumns({language: F.lit(None).cast("string"), score: F.lit(None).cast("double")}).schema
    return ready.mapInArrow(run, schema)
