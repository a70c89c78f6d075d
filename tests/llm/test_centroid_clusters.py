"""Clusters against comparing every vector with every centroid in each round."""

from __future__ import annotations

import hashlib

import numpy as np

from gridcast.llm import centroid_clusters as cc
from gridcast.llm import jobs
from gridcast.sources.tables import read_table


def expected(vectors: dict[int, list], clusters: int = 16, rounds: int = 3) -> dict[int, tuple]:
    ids = list(vectors)
    rows = np.floor(np.array([vectors[i] for i in ids], np.float64) * 64).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    places = rows[first[:clusters]]
    for step in range(rounds + 1):
        far = ((rows[:, None] - places[None]) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        if step < rounds:
            places = np.array([rows[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else place
                               for c, place in enumerate(places)])
    far = far.min(axis=1)
    return {i: (int(c), int(d), int(far[own == c].sum()), int(far.sum()),
                hashlib.sha256(",".join(map(str, places[c].tolist())).encode()).hexdigest())
            for i, c, d in zip(ids, own, far)}


def test_embeddings(spark, small_dir):
    vectors = {r.vec_id: r.embedding for r in read_table(spark, small_dir, "embeddings").collect()}
    assert {r.vec_id: tuple(r)[1:] for r in jobs.vector_clusters(spark, small_dir).collect()} == expected(vectors)


def test_ties_and_many_rounds(spark, monkeypatch):
    """Coarse values with many equal distances, in small blocks."""
    monkeypatch.setattr(cc, "BLOCK", 50)
    rng = np.random.default_rng(3)
    vectors = {i: (rng.integers(-3, 4, 3) / 64).tolist() for i in range(600)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>").repartition(3)
    got = cc.centroid_clusters(df, components=3, clusters=9, rounds=6)
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == expected(vectors, 9, 6)


def test_only_vectors_without_a_gap_are_compared_again():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.integers(0, 50, (500, 4)), rng.integers(1000, 1050, (500, 4))])
    start = cc.Centroids(np.array([[20] * 4, [1020] * 4]), np.zeros(2))
    block = cc.Block.place(np.arange(1000), rows, start)
    compared = []
    block._push = lambda some, centroids: compared.append(some)
    block.follow(start.moved(np.array([[25] * 4, [1025] * 4])))
    assert not compared and block.count.tolist() == [0, 0]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = {1: [0.0, 1.0], 2: [0.0, 1.0], 3: [-0.01, 5.0]}
    odd = [None, [], [1.0], [1.0, None], [nan, 1.0], [1.0, -inf], [1e9, 0.0]]
    rows = [(i, v, 1) for i, v in good.items()] + [(10 + i, v, 1) for i, v in enumerate(odd)] + [(None, [0.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int")
    assert {r.vec_id: tuple(r)[1:] for r in cc.centroid_clusters(df, components=2).collect()} == expected(good)
    assert cc.centroid_clusters(df.limit(0), components=2).count() == 0
