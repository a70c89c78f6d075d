"""Clusters of vectors around moving centroids, with exact whole-number arithmetic.

Vectors lie in blocks, and in each block every cluster keeps a heap of its vectors. A vector's key is the
gap between its distance to its own centroid and a lower bound of its distance to any other, plus how far
the cluster's gaps had shrunk when it was pushed. When centroids move, a gap shrinks by no more than the
own centroid's move and the largest move of another, so one number for each cluster is added up instead
of touching its vectors. Only vectors whose key that sum has reached are popped and compared with all
centroids again; the others cannot have changed their cluster.

Each round reads the blocks, writes them with their new heaps to the shared folder, and adds up what the
popped vectors changed in the sums of the clusters.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.stored import stored
from gridcast.session import ship_package

BLOCK = 4096         # vectors of a block
LARGEST = 2 ** 20    # a larger component's squared distances would not fit 64 bits
STATE = ("ids array<bigint>, vectors binary, keys array<array<double>>, members array<array<int>>, "
         "count array<bigint>, total array<bigint>")
STATE_ARROW = pa.schema({
    "ids": pa.list_(pa.int64()), "vectors": pa.binary(), "keys": pa.list_(pa.list_(pa.float64())),
    "members": pa.list_(pa.list_(pa.int32())), "count": pa.list_(pa.int64()), "total": pa.list_(pa.int64())})


@dataclass
class Centroids:
    """Where the centroids are, and by how much each cluster's gaps have shrunk so far."""
    places: np.ndarray
    shrunk: np.ndarray

    def moved(self, places: np.ndarray) -> Centroids:
        moves = np.sqrt(((places - self.places) ** 2).sum(axis=1).astype(np.float64))
        others = np.array([np.delete(moves, c).max(initial=0) for c in range(len(moves))])
        return Centroids(places, (self.shrunk + moves + others) * (1 + 1e-12))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row, the smaller of equals, and the key to push the row with."""
        far = np.stack([((rows - place) ** 2).sum(axis=1) for place in self.places], axis=1)
        own = far.argmin(axis=1)
        if far.shape[1] == 1:
            return own, np.full(len(rows), np.inf)
        two = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(np.float64))
        # The small deduction outweighs rounding, so that equal distances are always compared again.
        return own, two[:, 1] - two[:, 0] - 1e-9 * (1 + two[:, 1]) + self.shrunk[own]


@dataclass
class Block:
    """Vectors of one block, the heap of each cluster, and what the last step changed in the clusters' sums."""
    ids: np.ndarray
    rows: np.ndarray
    heaps: list[list[tuple[float, int]]]
    count: np.ndarray
    total: np.ndarray

    @classmethod
    def place(cls, ids: np.ndarray, rows: np.ndarray, centroids: Centroids) -> Block:
        size = len(centroids.places)
        block = cls(ids, rows, [[] for _ in range(size)], np.zeros(size, np.int64), np.zeros((size, rows.shape[1]), np.int64))
        block._push(np.arange(len(rows)), centroids)
        return block

    @classmethod
    def read(cls, batch: pa.RecordBatch, components: int) -> Iterator[Block]:
        for row in batch.to_pylist():
            ids = np.array(row["ids"])
            rows = np.frombuffer(row["vectors"], f"i{len(row['vectors']) // (len(ids) * components)}")
            heaps = [list(zip(*heap)) for heap in zip(row["keys"], row["members"])]
            yield cls(ids, rows.reshape(-1, components).astype(np.int64), heaps, np.array(row["count"]), None)

    def write(self) -> pa.RecordBatch:
        size = next(n for n in (1, 2, 4, 8) if (self.rows == self.rows.astype(f"i{n}")).all())
        row = {"ids": self.ids, "vectors": self.rows.astype(f"i{size}").tobytes(),
               "keys": [[key for key, _ in heap] for heap in self.heaps],
               "members": [[i for _, i in heap] for heap in self.heaps],
               "count": self.count, "total": self.total.ravel()}
        return pa.RecordBatch.from_pylist([row], STATE_ARROW)

    def _push(self, some: np.ndarray, centroids: Centroids) -> None:
        own, keys = centroids.nearest(self.rows[some])
        for cluster, key, i in zip(own.tolist(), keys.tolist(), some.tolist()):
            heapq.heappush(self.heaps[cluster], (key, i))
        self._add(own, some, 1)

    def _add(self, own: np.ndarray, some: np.ndarray, sign: int) -> None:
        self.count += sign * np.bincount(own, minlength=len(self.count))
        for cluster in np.unique(own):
            self.total[cluster] += sign * self.rows[some[own == cluster]].sum(axis=0)

    def follow(self, centroids: Centroids) -> None:
        """Compare the vectors again whose gap may be gone."""
        self.count, self.total = np.zeros_like(self.count), np.zeros((len(self.count), self.rows.shape[1]), np.int64)
        popped, left = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= centroids.shrunk[cluster]:
                popped.append(heapq.heappop(heap)[1])
                left.append(cluster)
        if popped:
            self._add(np.array(left), np.array(popped), -1)
            self._push(np.array(popped), centroids)

    def result(self, centroids: Centroids) -> pa.RecordBatch:
        """Id, cluster and squared distance of each vector."""
        own = np.empty(len(self.ids), np.int32)
        for cluster, heap in enumerate(self.heaps):
            own[[i for _, i in heap]] = cluster
        far = ((self.rows - centroids.places[own]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(self.ids), pa.array(own), pa.array(far)], ["id", "cluster", "distance"])


def _sums(blocks: DataFrame, clusters: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Change of each cluster's size and sum over all blocks: one row for each centroid's component."""
    numbers = np.zeros(clusters * (components + 1), np.int64)
    for place, total in (blocks.select(F.posexplode(F.concat("count", "total")).alias("place", "n"))
                         .groupBy("place").agg(F.sum("n")).collect()):
        numbers[place] = total
    return numbers[:clusters], numbers[clusters:].reshape(clusters, components)


def centroid_clusters(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 64,
                      scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every vector after ``rounds`` moves of the centroids.

    Each component x counts as the whole number floor(scale * x). The first centroids are the vectors with
    the smallest SHA-256 of "seed:key". A round gives each vector to its nearest centroid, of equally near
    ones to the one with the smaller number, and moves every centroid that has vectors to their mean,
    rounded down. After the last round the vectors are assigned once more.

    Columns: ``key`` (an integer); cluster; distance, squared; cluster_inertia and inertia, the sum of the
    distances in the cluster and in all; and centroid_sha256, the digest of the centroid's components joined
    by commas. Left out are rows without a key, and vectors that are null, have another length, or hold a
    component that is null, not finite, or 2**20 or more in size. Repeated rows count as often as they
    occur. With fewer vectors than ``clusters`` each is a centroid. An empty table gives no rows, and other
    columns are not read.
    """
    spark = df.sparkSession
    ship_package(spark)
    usable = (F.size(vector) == components) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    vectors = df.where(F.col(key).isNotNull() & usable).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(lot, "v").limit(clusters).collect()
    columns = f"{key} bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], columns)
    centroids = Centroids(np.floor(np.array([r.v for r in first]) * scale).astype(np.int64), np.zeros(len(first)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                rows = part.column("v").flatten().to_numpy().reshape(-1, components)
                yield Block.place(part.column("id").to_numpy(), np.floor(rows * scale).astype(np.int64), start).write()

    def follow(now: Centroids):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in Block.read(batch, components):
                    block.follow(now)
                    yield block.result(now) if last else block.write()
        return run

    start, last = centroids, False
    blocks = stored(vectors.mapInArrow(place, STATE))
    size, total = _sums(blocks, len(first), components)
    for step in range(rounds):
        means = np.where(size[:, None] > 0, total // np.maximum(size, 1)[:, None], centroids.places)
        centroids, last = centroids.moved(means), step == rounds - 1
        blocks = stored(blocks.mapInArrow(follow(centroids), "id bigint, cluster int, distance bigint" if last else STATE))
        if not last:
            more = _sums(blocks, len(first), components)
            size, total = size + more[0], total + more[1]
    inertia = dict(blocks.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    described = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, place)).encode()).hexdigest())
         for c, place in enumerate(centroids.places.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return blocks.join(F.broadcast(described), "cluster").select(F.col("id").alias(key), *columns.replace(",", "").split()[2::2])
