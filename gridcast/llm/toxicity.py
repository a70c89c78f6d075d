"""Toxicity of texts by a subsequence string kernel, so that gapped and padded insults still count.

Two words are similar as far as they share subsequences of three letters, each weighted by how closely
its letters stand together: "idxiot" and "i.d.i.o.t" remain close to "idiot". Support vector machines over
this kernel, with Nyström landmarks, are trained on the words of labelled texts. Only some words of a toxic
text are to blame; they are found by their fragments. Some stand in toxic texts alone, so that one such word
is enough. Others are ambiguous: clean texts have them too, but only toxic ones repeat them. Each kind has a
machine of its own.

The kernel is a product of explicit features, so landmarks, projection and machine fold into one weight
for each subsequence. A last machine joins, over whole texts, how bad the worst word is and how densely
ambiguous words are repeated, and gives the probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import svm
from gridcast.llm.arrow import list_lengths, segment_sums, text_bytes
from gridcast.session import materialize, ship_package

DECAY = 0.6         # weight of each letter that a subsequence spans
SPAN = 7            # letters that a subsequence may span
STEPS = [(a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a)]
LETTERS = 32
FRAGMENT = 5
DENSE = 0.5         # repeats for each hundred words from which a fragment counts as repeated
TRAINING_TEXTS = 8000   # expected size of the training sample, half of it toxic where there are enough
MOST_WORDS = 3000       # words of each class that the machine is trained on
LANDMARKS = 200
# Letter classes of bytes: a-z are 1 to 26, digits and signs that stand in for letters count as those,
# bytes of other letters share five classes, everything else is skipped.
CLASS = np.zeros(256, np.int64)
CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    CLASS[ord(sign)] = CLASS[ord(letter)]
CLASS[0x80:] = 27 + np.arange(0x80) % 5


def spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of all words, one after another, and each word's number of letters."""
    offsets, data = text_bytes(words)
    classes = CLASS[data]
    counts = segment_sums((classes > 0).astype(np.int64), np.diff(offsets))
    return classes[classes > 0], counts


def subsequences(classes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spacing: start positions, subsequence numbers and the weight of the spacing."""
    ends = np.repeat(np.cumsum(counts), counts)
    index = np.arange(len(classes))
    for a, b in STEPS:
        at = index[index + a + b < ends]
        yield at, (classes[at] * LETTERS + classes[at + a]) * LETTERS + classes[at + a + b], DECAY ** (a + b - 2)


def lengths_norm(counts: np.ndarray) -> np.ndarray:
    """Length of the feature vector of a word, as its number of letters gives it."""
    squares = sum(np.maximum(counts - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS)
    return np.sqrt(np.maximum(squares, 1))


def features(words: list[str]) -> np.ndarray:
    """Explicit kernel features of a few words, one row each."""
    classes, counts = spell(pa.array(words, pa.string()))
    owner = np.repeat(np.arange(len(words)), counts)
    rows = np.zeros((len(words), LETTERS ** 3), np.float32)
    for at, number, weight in subsequences(classes, counts):
        np.add.at(rows, (owner[at], number), weight)
    return rows / lengths_norm(counts)[:, None]


def repeats(times: np.ndarray | int, words: np.ndarray | int) -> np.ndarray | float:
    """How densely something is repeated in a text of so many words: 0 if it stands there once."""
    return np.maximum(times - 1, 0) / (1 + words / 100)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each subsequence: for words that are toxic by themselves, and for ambiguous ones
    bias: np.ndarray
    slopes: np.ndarray = field(default_factory=lambda: np.ones(2))
    shift: float = 0.0

    def words(self, words: pa.Array) -> np.ndarray:
        """Both margins of each word; positive is toxic or ambiguous."""
        classes, counts = spell(words)
        sums = np.zeros((len(classes), self.weights.shape[1]))
        for at, number, weight in subsequences(classes, counts):
            sums[at] += weight * self.weights[number]
        return segment_sums(sums, counts) / lengths_norm(counts)[:, None] + self.bias

    def texts(self, lists: pa.Array) -> np.ndarray:
        """For each text, given as a list of words: the margin of its worst word and the repeats of ambiguous ones."""
        words = lists.flatten().dictionary_encode()
        places = words.indices.to_numpy(zero_copy_only=False)
        margins = self.words(words.dictionary)[places]
        long = pc.match_substring_regex(words.dictionary, r"(\p{L}.*){3}").to_numpy(zero_copy_only=False)[places]
        counts = list_lengths(lists)
        starts = np.minimum(np.cumsum(counts) - counts, len(margins))
        worst = np.maximum.reduceat(np.append(margins[:, 0], -3.0), starts) if len(counts) else np.empty(0)
        ambiguous = segment_sums((long & (margins[:, 1] > 0)).astype(np.int64), counts)
        dense = repeats(ambiguous, segment_sums(long.astype(np.int64), counts))
        return np.column_stack([np.where(counts > 0, np.clip(worst, -3, 3), -3.0), np.minimum(dense, 1)])

    def probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.slopes + self.shift, -50, 50)))


def normalized(text: Column) -> Column:
    """Lower-cased text in which letters spelled out one by one stand together.

    Three or more signs in a row are emphasis, not letters, and are left out.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[$@]{3,}", "")
    return F.regexp_replace(plain, r"(?<=(?<!\S)[a-z])[\s.*_-]+(?=[a-z](?!\w))", "")


def _tally(rows: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word occurs."""
    return rows.select("toxic", F.explode(F.array_distinct("words")).alias("value")).groupBy("value").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def _tally_fragments(rows: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each fragment of a word occurs, and in how many it is repeated."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tallies = [Counter() for _ in range(4)]
            for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist()):
                times: Counter[str] = Counter()
                for word, n in Counter(words).items():
                    for fragment in {word[i:i + FRAGMENT] for i in range(max(1, len(word) - FRAGMENT + 1))}:
                        times[fragment] += n
                tallies[1 - toxic].update(times.keys())
                tallies[3 - toxic].update(f for f, n in times.items() if n > 1 and repeats(n, len(words)) >= DENSE)
            values = list(tallies[0] | tallies[1])
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), *(pa.array([t[v] for v in values], pa.int64()) for t in tallies)],
                                             ["value", "bad", "good", "bad_again", "good_again"])

    found = rows.mapInArrow(run, "value string, bad long, good long, bad_again long, good_again long")
    return found.groupBy("value").agg(*[F.sum(n).alias(n) for n in found.columns[1:]])


def _blamed(fragments: DataFrame, bad: str, good: str, share: float) -> list[str]:
    """The fragments of which nine in ten texts are toxic, if chance would not bring it about.

    ``share`` is that of all texts. Chance has as many tries as there are fragments in enough texts to
    stand out at all.
    """
    seen = F.col(bad) + F.col(good)
    tries, limit = 0, math.inf
    for r in fragments.where(seen > 0).groupBy(seen.alias("seen")).agg(F.count("*").alias("n")).orderBy(F.desc("seen")).collect():
        if r.seen * -math.log(share) <= math.log(tries + r.n) + 2:
            break
        tries += r.n
        limit = math.log(tries) + 2
    rate = F.least((F.col(bad) + 1e-9) / seen, F.lit(1 - 1e-9))
    surprise = seen * (rate * F.log(rate / share) + (1 - rate) * F.log((1 - rate) / (1 - share)))
    found = fragments.where(seen > 0).where((rate > max(0.9, share)) & (surprise > limit))
    return [r.value for r in found.orderBy(surprise.desc(), "value").limit(LANDMARKS // 2).collect()]


def _word_machine(tally: DataFrame, blamed: list[str], ambiguous: bool) -> tuple[np.ndarray, float]:
    """Weights of the subsequences and bias that tell words with a blamed fragment from clean words.

    Without such words every word is clean. Ambiguous words may stand in more clean texts than toxic ones.
    """
    nothing = np.zeros(LETTERS ** 3), -1.0
    if not blamed:
        return nothing
    known = F.array(*[F.lit(b) for b in blamed])
    tally = materialize(tally.withColumn("guilty", F.exists(known, lambda b: F.contains("value", b))))
    guilty, clean = ("guilty", "not guilty and good > bad") if ambiguous else ("guilty and bad > good", "good > bad")
    bad = [r.value for r in tally.where(guilty).orderBy(F.desc("bad"), "value").limit(MOST_WORDS).collect()]
    first = F.desc("good" if ambiguous else "guilty")
    good = [r.value for r in tally.where(clean).orderBy(first, F.xxhash64("value")).limit(20 * MOST_WORDS).collect()]
    if not bad or not good:
        return nothing
    model = None
    for _ in range(3):  # each time, the clean words that look worst so far take part
        if model is not None:
            good = [good[i] for i in np.argsort(-model.words(pa.array(good, pa.string()))[:, 0], kind="stable")]
        chosen = good[:MOST_WORDS // 2] + good[MOST_WORDS // 2::max(1, 2 * len(good) // MOST_WORDS)]
        marks = features(blamed + chosen[:LANDMARKS // 4] + chosen[-(LANDMARKS // 4):])
        values, vectors = np.linalg.eigh(marks @ marks.T)
        keep = values > 1e-4 * values[-1]
        projection = marks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
        rows = np.vstack([features(part) @ projection for part in (bad[i:i + 500] for i in range(0, len(bad), 500))]
                         + [features(part) @ projection for part in (chosen[i:i + 500] for i in range(0, len(chosen), 500))])
        found = svm.fit(rows, np.arange(len(rows)) < len(bad), cost=100.0)
        model = ToxicityModel((projection @ found[:-1])[:, None], found[-1:])
    return model.weights[:, 0], float(model.bias[0])


def drawn(labels: DataFrame, toxic: str = "toxic", key: str = "doc_id") -> DataFrame:
    """About TRAINING_TEXTS of the rows labelled 1 or 0, half of each where there are enough, chosen by a
    hash of ``key``."""
    labelled = labels.where(F.col(toxic).isin(0, 1))
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(toxic).cast("int")).agg(F.count("*")).collect()}
    limit = {label: 1_000_000 * TRAINING_TEXTS / 2 / max(1, counts.get(label, 0)) for label in (0, 1)}
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000))
                          < F.when(F.col(toxic).cast("int") == 1, limit[1]).otherwise(limit[0]))


def train(df: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> ToxicityModel | None:
    """Fit on labelled texts (``toxic`` 1 or 0); None if no word tells toxic texts from others.

    About TRAINING_TEXTS texts are used (see ``drawn``); rows with nulls are left out. Where labels stand in
    a table of their own, draw from that first, so that only the texts drawn are joined to it.
    """
    words = F.regexp_extract_all(normalized(F.col(text)), F.lit(r"\p{L}{3,}"), F.lit(0))
    sample = materialize(drawn(df.where(F.col(text).isNotNull()), toxic, key)
                         .select(F.col(toxic).cast("int").alias("toxic"), words.alias("words")))
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None

    share = sizes[1] / (sizes[0] + sizes[1])
    fragments = materialize(_tally_fragments(sample))
    certain = _blamed(fragments, "bad", "good", share)
    ambiguous = _blamed(fragments, "bad_again", "good_again", share)
    if not certain and not ambiguous:
        return None
    tally = materialize(_tally(sample))
    machines = [_word_machine(tally, certain, False), _word_machine(tally, ambiguous, True)]
    model = ToxicityModel(np.column_stack([w for w, _ in machines]), np.array([b for _, b in machines]))
    found = _found(sample, model).toArrow()
    return _calibrated(model, np.column_stack([found.column("worst"), found.column("dense")]), found.column("toxic").to_numpy())


def _found(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    ship_package(sample.sparkSession)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst, dense = shared.value.texts(batch.column("words")).T
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(worst), pa.array(dense)], ["toxic", "worst", "dense"])

    return sample.mapInArrow(run, "toxic int, worst double, dense double")


def _calibrated(model: ToxicityModel, found: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the probability of a toxic text to what its words show, both classes counting equally."""
    x = np.column_stack([found, np.ones(len(found))])
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic != 1).sum()))
    theta = np.array([1.0, 1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 1e-3 * theta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        theta = theta - np.linalg.solve(curve, slope)
    return ToxicityModel(model.weights, model.bias, np.maximum(theta[:2], 0.1), float(theta[2]))


def score(df: DataFrame, model: ToxicityModel | None, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the probability, 0 to 1, that each text is toxic.

    Texts without words, null ones included, score lowest; without a model every text scores 0. All
    rows and all other columns stay; ``output`` replaces a column of that name. Equal texts score equally.
    """
    if model is None:
        return df.withColumn(output, F.lit(0.0))
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # one weight for each subsequence
    rows = df.drop(output)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.utf8_split_whitespace(batch.column("__text"))
            result = shared.value.probability(shared.value.texts(lists))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(result)], [*names, output])

    schema = rows.withColumn(output, F.lit(None).cast("double")).schema
    return rows.withColumn("__text", normalized(F.col(text))).mapInArrow(run, schema)
