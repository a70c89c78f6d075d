"""Near-duplicate embeddings with a product-quantised inverted index.

The index is fitted on a bounded sample: coarse centres, each with a list of the vectors nearest to it,
and for each part of the dimensions a code book of what the centre leaves over. Every vector is stored
in one list as codes with its own rounding error.

Each vector looks into the PROBES lists nearest to it, without those that cannot hold a partner: a vector
within the search radius that is nearer to another centre lies beyond the plane between both centres. In
a list, table lookups give the distances to the coded vectors; whatever the rounding error cannot rule
out is confirmed by its exact cosine. So no wrong link is ever found, and a right one is missed only if
its partner's list is not among the nearest.

Lists are cut into blocks and each task compares two blocks. It returns the number of links of each
vector and enough links to connect the block's components, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import sorted_groups
from gridcast.llm.components import components
from gridcast.llm.stored import stored
from gridcast.session import ship_package

SAMPLE = 20_000      # most vectors, about, that the index is fitted on
LIST = 400           # vectors for each list that the number of lists aims at
MOST_LISTS = 4096
PROBES = 8           # lists that each vector looks into, at most
PARTS = 8
CODES = 64           # code words of each part
BLOCK = 1000         # vectors of a block


def kmeans(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """At most ``k`` centres of the rows."""
    rng = np.random.default_rng(seed)
    centres = rows[np.sort(rng.choice(len(rows), min(k, len(rows)), replace=False))]
    for _ in range(rounds):
        near = nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        size = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return np.unique(centres, axis=0)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Nearest centre of each row, in blocks."""
    size = (centres ** 2).sum(axis=1)
    return np.concatenate([np.argmin(size - 2 * rows[i:i + 2000] @ centres.T, axis=1)
                           for i in range(0, len(rows), 2000)]) if len(rows) else np.empty(0, np.int64)


@dataclass
class Index:
    centres: np.ndarray
    books: list[np.ndarray]   # code words of each part of the residual
    parts: list[np.ndarray]   # dimensions of each part

    @classmethod
    def fit(cls, rows: np.ndarray, total: int) -> Index:
        centres = kmeans(rows, max(1, min(MOST_LISTS, len(rows) // 8 + 1, total // LIST)))
        rest = rows - centres[nearest(rows, centres)]
        parts = [p for p in np.array_split(np.arange(rows.shape[1]), PARTS) if len(p)]
        return cls(centres, [kmeans(rest[:, p], CODES) for p in parts], parts)

    def place(self, rows: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Home list, codes and rounding error of each row, and the lists to look into."""
        home = nearest(rows, self.centres)
        rest = rows - self.centres[home]
        codes = np.column_stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)]).astype(np.uint8)
        back = np.zeros_like(rest)
        for i, (p, b) in enumerate(zip(self.parts, self.books)):
            back[:, p] = b[codes[:, i]]
        square = (self.centres ** 2).sum(axis=1)
        far = (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ self.centres.T + square
        apart = np.sqrt(np.maximum(square[home][:, None] - 2 * self.centres[home] @ self.centres.T + square, 1e-12))
        plane = (far - far[np.arange(len(rows)), home][:, None]) / (2 * apart)
        plane[np.arange(len(rows)), home] = 0
        near = np.argsort(far, axis=1)[:, :PROBES]
        lists = [some[p[some] <= radius + 1e-6] for some, p in zip(near, plane)]
        return home, codes, np.sqrt(((rest - back) ** 2).sum(axis=1)), lists

    def distances(self, seekers: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each seeker to each coded vector of a list, from one table for each part."""
        rest, total = seekers - self.centres[home], np.zeros((len(seekers), len(codes)))
        for i, (p, b) in enumerate(zip(self.parts, self.books)):
            table = ((rest[:, None, p] - b[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, i]]
        return total


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    rows = rows / largest
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _spread(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all components of the marked pairs, each vector with its component's smallest id."""
    low = np.minimum(a, np.where(links, b[None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    while True:
        other = np.where(links, low[:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
        other = np.minimum(other, b)
        new = np.minimum(low, np.where(links, other[None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (new == low).all():
            return sorted({(int(i), int(j)) for i, j in [*zip(a, low), *zip(b, other)] if i != j})
        low = new


def vector_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``, in double precision.

    Columns: ``key`` (an integer), n_links (other vectors linked directly), component_id (the smallest
    key reachable by links, itself included) and kept (true for that smallest one). Vectors that are
    null, empty or zero, or hold a null or non-finite number, link with nothing, nor do vectors of
    different lengths with each other, nor rows without a key. Every row counts as a vector, repeated ones too; an empty table
    gives no rows, and other columns are not read.
    """
    ship_package(df.sparkSession)
    kind = df.schema[vector].dataType.simpleString()
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.when(F.col(key).isNotNull(), F.col(vector).cast(
        kind if kind == "array<float>" else "array<double>")).alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~F.coalesce(odd, F.lit(True)) & F.exists("v", lambda x: x != 0)
    # Equal vectors are compared once.
    copies = rows.where(usable).groupBy("v").agg(F.min("id").alias("one"), F.count("*").alias("copies"))
    distinct = stored(copies)
    found = []
    for size, total in sorted((r.n, r.total) for r in distinct.groupBy(F.size("v").alias("n"))
                              .agg(F.count("*").alias("total")).collect()):  # one row for each vector length
        found.append(_search(distinct.where(F.size("v") == size), total, threshold))
    if not found:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    results = found[0]
    for more in found[1:]:
        results = results.union(more)
    results = stored(results)
    links = results.where("b is not null").select("a", "b")
    counts = results.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    named = stored(distinct.join(counts, distinct["one"] == counts["a"], "left").drop("a")
                        .join(components(links), F.col("one") == F.col("id"), "left")
                        .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.coalesce("component", "one").alias("component_id")))
    return rows.join(named, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def _search(distinct: DataFrame, total: int, threshold: float) -> DataFrame:
    """Columns a, b, n: connecting links, and rows without b that add n links to vector a."""
    sample = distinct.where(F.pmod(F.xxhash64("one"), F.lit(1_000_000)) < max(1_000_000 * SAMPLE / total, 1))
    taken = sample.select("one", "v").toArrow().sort_by("one")
    if not taken.num_rows:
        taken = distinct.select("one", "v").orderBy("one").limit(1).toArrow()
    index = Index.fit(_unit(pa.concat_arrays(taken.column("v").chunks)), total)
    shared = distinct.sparkSession.sparkContext.broadcast(index)  # MOST_LISTS centres at most
    radius = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    kind = distinct.schema["v"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            home, codes, error, lists = shared.value.place(_unit(batch.column("v")), radius)
            size = np.array([len(x) for x in lists])
            own, lists = np.repeat(np.arange(len(size)), size), np.concatenate(lists)
            at_home = home[own] == lists
            taken = batch.select(["one", "copies", "v"]).take(pa.array(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int32()), pa.array(at_home), *taken.columns,
                 pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(own)), pa.array(error[own])],
                ["list", "stored", "one", "copies", "v", "codes", "error"])

    placed = stored(distinct.mapInArrow(
        place, f"list int, stored boolean, one bigint, copies bigint, v {kind}, codes binary, error double"))
    # Every block of seekers of a list meets every block of vectors stored there.
    sizes = F.broadcast(placed.groupBy("list").agg(
        F.ceil(F.count_if("stored") / BLOCK).cast("int").alias("n_stored"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("n_seeking")))  # a row for each list
    spread = placed.join(sizes, "list")
    columns = ["list", "one", "copies", "v", "codes", "error"]

    def blocks(own: str, others: str) -> list:
        return [F.pmod(F.xxhash64("one"), F.col(own)).cast("int").alias("own"),
                F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias("other")]

    seeking = spread.where("n_stored > 0").select(*columns, *blocks("n_seeking", "n_stored"), F.lit(False).alias("stored"))
    indexed = spread.where("stored").select(*columns, *blocks("n_stored", "n_seeking"), F.lit(True).alias("stored"))
    pairs = seeking.withColumn("block", F.xxhash64("list", "own", "other")).union(
        indexed.withColumn("block", F.xxhash64("list", "other", "own")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "block"):
            group = group.combine_chunks()
            role = group.column("stored").to_numpy()
            ids, copies = group.column("one").to_numpy(), group.column("copies").to_numpy()
            rows = _unit(pa.concat_arrays(group.column("v").chunks))
            codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint8).reshape(len(rows), -1)
            a, b = np.flatnonzero(~role), np.flatnonzero(role)
            if not len(a) or not len(b):
                continue
            coded = shared.value.distances(rows[a], group.column("list")[0].as_py(), codes[b])
            near = np.sqrt(coded) - group.column("error").to_numpy()[b] <= radius
            near &= ids[a][:, None] != ids[b][None]
            some = near.any(axis=1)
            a, near = a[some], near[some]
            links = near & (rows[a] @ rows[b].T >= threshold)
            n = links @ copies[b]
            pairs = _spread(links, ids[a], ids[b])
            hit = n > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([*(p[0] for p in pairs), *ids[a][hit].tolist()], pa.int64()),
                 pa.array([*(p[1] for p in pairs), *[None] * int(hit.sum())], pa.int64()),
                 pa.array([*[0] * len(pairs), *n[hit].tolist()], pa.int64())], ["a", "b", "n"])

    columns = ["block", "list", "stored", "one", "copies", "v", "codes", "error"]
    return (pairs.select(*columns).repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a bigint, b bigint, n bigint"))
