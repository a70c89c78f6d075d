"""Linked vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from gridcast.llm import jobs
from gridcast.llm import vector_duplicates as vd
from gridcast.sources.tables import read_table


def expected(vectors: dict[int, list | None], threshold: float) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    good = [i for i in ids if vectors[i] and None not in vectors[i] and np.isfinite(vectors[i]).all() and any(vectors[i])]
    links = {i: set() for i in ids}
    for size in {len(vectors[i]) for i in good}:
        own = [i for i in good if len(vectors[i]) == size]
        rows = np.array([vectors[i] for i in own], np.float64)
        rows /= np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
        for a, b in zip(*np.nonzero(rows @ rows.T >= threshold)):
            links[own[a]].add(own[b])
    group = {}
    for start in ids:
        if start not in group:
            todo = [start]
            while todo:
                i = todo.pop()
                if i not in group:
                    group[i] = start
                    todo.extend(links[i])
    return {i: (len(links[i] - {i}), group[i]) for i in ids}


def test_embeddings(spark, small_dir):
    vectors = {r.vec_id: r.embedding for r in read_table(spark, small_dir, "embeddings").collect()}
    got = {r.vec_id: (r.n_links, r.component_id) for r in jobs.near_duplicate_vectors(spark, small_dir).collect()}
    assert got == expected(vectors, 0.9)


def test_clusters_over_many_blocks(spark, monkeypatch):
    for name, value in {"LIST": 20, "BLOCK": 16}.items():
        monkeypatch.setattr(vd, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 10))
    rows = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 10)) * rng.choice([0.0, 0.1, 0.3, 0.8], (500, 1))
    vectors = {int(i): r.tolist() for i, r in zip(rng.permutation(1000), rows)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vd.vector_duplicates(df).collect()}
    assert got == expected(vectors, 0.9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0], [1e-30, 0.0],
               [1.0], [-1.0], [3.0], [1.0, 0.3], [-1.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, copies int")
    result = vd.vector_duplicates(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == expected(dict(enumerate(vectors)), 0.9)
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)
    assert vd.vector_duplicates(df.limit(0)).count() == 0
