"""Exact duplicates among texts, found through an extendible-hash index of Parquet files.

Every task that reads texts joins the equal ones it meets and writes each once to the shared folder, as
an entry with its hash. The index has a directory: the first bits of a hash name a bucket. A bucket that
holds too many bytes is split by the next bit, and the directory doubles when no bit is left. Each task
then owns the buckets of some key ranges and reads their entries in the order of their hashes. Entries
with the same hash form a chain, in which texts are compared byte by byte, so equal hashes of different
texts do no harm. Documents find their group by the entry that their own task made for them: a text
that a third of all documents share is one entry for each reading task, not a row for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.stored import stored
from gridcast.session import ship_package

SPACES = r"[\x20\x09-\x0D]+"
BUCKET = 4_000_000       # bytes of text above which a bucket is split
DEEPEST = 16             # bits of the directory, at most; 65,536 buckets
HELD = 32_000_000        # bytes of text that a reading task remembers at once
ROWS = 2000              # rows of a result batch

ENTRY = "id bigint, entry bigint, first boolean, hash bigint, body string, size int, copies bigint, low bigint"
GROUP = "entry bigint, keeper bigint, keep_id bigint, group_size bigint, text_sha256 string"


def directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each hash prefix, given the bytes of each of the 2**n finest prefixes.

    Starts with one bucket for everything. While one is overfull it is split by the next bit of its
    hashes; if it was as deep as the directory, the directory doubles first.
    """
    finest = len(sizes).bit_length() - 1
    sums = np.concatenate([[0], np.cumsum(sizes)])
    depth, pointers = 0, np.zeros(1, np.int64)
    start, bits = [0], [0]   # first prefix and depth of each bucket
    todo = [0]
    while todo:
        bucket = todo.pop()
        width = 1 << finest - bits[bucket]
        if bits[bucket] == finest or sums[start[bucket] + width] - sums[start[bucket]] <= capacity:
            continue
        if bits[bucket] == depth:
            depth, pointers = depth + 1, np.repeat(pointers, 2)
        bits[bucket] += 1
        start.append(start[bucket] + width // 2)
        bits.append(bits[bucket])
        cell = 1 << depth - bits[bucket]
        first = start[-1] >> finest - depth
        pointers[first:first + cell] = len(start) - 1
        todo += [bucket, len(start) - 1]
    return np.repeat(pointers, len(sizes) // len(pointers))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a schema in Spark's notation."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with the entry of its text, and a row for each entry."""
    number = TaskContext.get().partitionId() << 32
    known: dict[str, list] = {}   # text: entry, hash, copies, lowest id
    held = 0

    def entries() -> Iterator[pa.RecordBatch]:
        some: list[tuple] = []
        size = 0
        for body, (entry, code, copies, low) in known.items():
            some.append((None, entry, None, code, body, len(body), copies, low))
            size += len(body)
            if len(some) == ROWS or size > BUCKET:
                yield _batch(some, ENTRY)
                some, size = [], 0
        yield _batch(some, ENTRY)

    for batch in batches:
        ids = batch.column("id").to_pylist()
        own, first = [], []
        for key, code, body in zip(ids, batch.column("hash").to_pylist(), batch.column("body").to_pylist()):
            entry = known.get(body)
            if entry is None:
                entry = known[body] = [number, code, 0, None]
                number += 1
                held += len(body)
            entry[2] += 1
            better = entry[2] == 1 or key is not None and (entry[3] is None or key < entry[3])
            if better:
                entry[3] = key
            own.append(entry[0])
            first.append(better)
        yield _batch([(key, entry, best, *[None] * 5) for key, entry, best in zip(ids, own, first)], ENTRY)
        if held > HELD:
            yield from entries()
            known.clear()
            held = 0
    yield from entries()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of each entry; entries come in the order of their bucket and hash."""
    chain: dict[str, list] = {}   # each text of the current hash: its entries, copies, lowest id, its entry
    current = None

    def groups() -> Iterator[pa.RecordBatch]:
        for body, (entries, copies, low, keeper) in chain.items():
            digest = hashlib.sha256(body.encode()).hexdigest()
            for entry in entries:
                ready.append((entry, keeper, low, copies, digest))
                if len(ready) == ROWS:
                    yield _batch(ready, GROUP)
                    ready.clear()

    ready: list[tuple] = []
    for batch in batches:
        for code, entry, body, copies, low in zip(*(batch.column(c).to_pylist()
                                                    for c in ("hash", "entry", "body", "copies", "low"))):
            if code != current:
                yield from groups()
                chain, current = {}, code
            group = chain.setdefault(body, [[], 0, None, entry])
            group[0].append(entry)
            group[1] += copies
            if low is not None and (group[2] is None or low < group[2]):
                group[2:] = low, entry
    yield from groups()
    yield _batch(ready, GROUP)


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts. Runs of space characters (0x20, 0x09-0x0D) count as one space.

    Columns: ``key`` (an integer); keep_id, the smallest key among the equal texts; group_size, their
    number; kept, true for the one row of each group that stays; and text_sha256, the digest of the text
    with single spaces. Every row of ``df`` gives one row. Null texts count as empty, and all empty texts
    are equal. Of rows that repeat the smallest key too, one stays. Rows without a key stay only if no
    equal text has one; then keep_id is null. Other columns are not read, and an empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    body = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    rows = df.select(F.col(key).cast("bigint").alias("id"), body.alias("body"))
    read = stored(rows.withColumn("hash", F.xxhash64("body")).mapInArrow(_read, ENTRY))
    entries = read.where("size is not null").withColumn("prefix", F.shiftrightunsigned("hash", 64 - DEEPEST).cast("int"))
    sizes = np.zeros(1 << DEEPEST, np.int64)
    for prefix, total in entries.groupBy("prefix").agg(F.sum("size")).collect():  # 2**DEEPEST rows at most
        sizes[prefix] = total
    buckets = spark.createDataFrame(list(enumerate(directory(sizes, BUCKET).tolist())), "prefix int, bucket int")
    groups = (entries.join(F.broadcast(buckets), "prefix")  # 2**DEEPEST rows
              .select("bucket", "hash", "entry", "body", "copies", "low")
              .repartition("bucket").sortWithinPartitions("bucket", "hash").mapInArrow(_own, GROUP))
    documents = read.where("size is null").select("id", "entry", "first")
    stays = F.col("first") & (F.col("entry") == F.col("keeper")) & F.col("id").eqNullSafe(F.col("keep_id"))
    return documents.join(groups, "entry").select(F.col("id").alias(key), "keep_id", "group_size",
                                                  stays.alias("kept"), "text_sha256")
