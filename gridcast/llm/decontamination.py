"""Finding benchmark passages in training documents, with SQL functions only.

A benchmark item occurs in a document when one of its windows, 13 consecutive words or the whole of a
shorter item, does. Whoever holds a window of L words holds a whole block of (L + 1) / 2 words that
starts at a multiple of that length, so a first pass looks up only these few blocks of each document
in the hashed n-grams of the benchmark. Documents with a hit are then scanned window by window, and
equal hashes are confirmed on the words themselves.

Hashed benchmark n-grams and lists of matching ids are broadcast up to a counted size; beyond it
the same joins shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import materialize

WINDOW = 13
SMALL_ROWS = 1_000_000  # broadcast limit in rows of a few numbers, about 16 MB
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters A-Z, digits and everything beyond ASCII make words.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _small(df: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def _block(length: Column) -> Column:
    return F.floor((length + 1) / 2).cast("int")


def _runs(values: Column, length: Column, step: Column | None = None) -> Column:
    """Start positions from 1 of the runs of ``length`` values, every ``step``."""
    last = F.size(values) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, step if step is not None else F.lit(1))).otherwise(
        F.array().cast("array<int>"))


def _part(values: str, n: int, form: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """What ``form`` makes of the ``n`` values from a given position on."""
    return lambda at: form(F.slice(values, at, F.lit(n)))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Columns item, length, window (its words joined by spaces) and hashes (of its words)."""
    lowered = benchmark.select(F.col(item).alias("item"), words(F.translate(text, UPPER, LOWER)).alias("w"))
    lowered = lowered.where(F.size("w") > 0).withColumn("length", F.least(F.lit(WINDOW), F.size("w")))
    starts = F.explode(_runs(F.col("w"), F.col("length")))
    window = lowered.select("item", "length", "w", starts.alias("at")).select(
        "item", "length", F.slice("w", F.col("at"), F.col("length")).alias("w"))
    return window.select("item", "length", F.array_join("w", " ").alias("window"),
                         F.transform("w", lambda w: F.xxhash64(F.lower(w))).alias("hashes")).distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    Columns: ``key``, n_words, n_hit (words inside any occurrence of a window), items (sorted array of
    the ids, as strings, of the items with an occurrence) and contaminated (n_hit is at least a
    twentieth of n_words, and not 0). A-Z count as a-z. Null and empty texts have no words. Items without
    words never occur; an item without an id counts for n_hit only. Rows that repeat a key are taken as
    copies of one document and give one row. Either table may be empty; other columns are not read.
    """
    windows = materialize(benchmark_windows(benchmark, item, item_text))
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # 13 at most
    blocks = sorted({(n + 1) // 2 for n in lengths})
    docs = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    hashed = docs.select("id", F.transform(words(F.col("text")), lambda w: F.xxhash64(F.lower(w))).alias("h"))
    probes = [F.transform(_runs(F.col("h"), F.lit(n), F.lit(n)), _part("h", n, F.xxhash64)) for n in blocks]
    probes = F.concat(*probes) if probes else F.array().cast("array<bigint>")
    known = windows.select("hashes", F.explode(_runs(F.col("hashes"), _block(F.col("length")))).alias("at"),
                           _block(F.col("length")).alias("n"))
    known = materialize(known.select(F.xxhash64(F.slice("hashes", F.col("at"), F.col("n"))).alias("probe")).distinct())
    found = (hashed.select("id", F.size("h").cast("bigint").alias("n_words"), F.explode_outer(probes).alias("probe"))
             .join(_small(known.withColumn("hit", F.lit(True))), "probe", "left")
             .groupBy("id").agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("hit"), F.lit(False)).alias("hit")))
    found = materialize(found)

    suspects = docs.join(_small(found.where("hit").select("id")), "id", "left_semi")
    lowered = suspects.select("id", words(F.translate("text", UPPER, LOWER)).alias("w"))
    sought = _small(windows.select("item", "length", "window", F.xxhash64("window").alias("hash")))
    scans = [lowered.select("id", F.lit(n).alias("length"), F.posexplode(F.transform(
        _runs(F.col("w"), F.lit(n)), _part("w", n, lambda w: F.array_join(w, " ")))).alias("at", "window"))
        for n in lengths]
    result = found.select("id", "n_words")
    if scans:
        hits = materialize(reduce(DataFrame.union, scans).withColumn("hash", F.xxhash64("window"))
                           .join(sought, ["hash", "length", "window"]).select("id", "length", "at", "item"))
        covered = (hits.select("id", "at", "length").distinct()
                   .select("id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word")).distinct()
                   .groupBy("id").agg(F.count("*").alias("n_hit")))
        items = (hits.where("item is not null").select("id", F.col("item").cast("string").alias("item")).distinct()
                 .groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items")))
        result = result.join(covered, "id", "left").join(items, "id", "left")
    else:
        result = result.withColumns({"n_hit": F.lit(0), "items": F.lit(None).cast("array<string>")})
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return result.select(F.col("id").alias(key), "n_words", n_hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` without the contaminated ones; all columns and all other rows stay.

    Rows without a key are judged by their texts alone. Null and empty texts stay.
    """
    unnamed = F.col(key).isNull()
    if not documents.where(unnamed).isEmpty():
        by_text = documents.where(unnamed).withColumn("__text", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
        parts = (documents.where(~unnamed), key), (by_text, "__text")
        named, rest = (remove_contaminated(d, benchmark, k, text, item, item_text) for d, k in parts)
        return named.unionByName(rest.drop("__text"))
    marked = contamination(documents, benchmark, key, text, item, item_text).where("contaminated").select(key)
    return documents.join(_small(materialize(marked)), key, "left_anti").select(documents.columns)
