"""Groups of equal texts against grouping them in memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from gridcast.llm import exact_duplicates as ed
from gridcast.llm import jobs
from gridcast.sources.tables import read_table


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    return {key: (min(keys), len(keys), key == min(keys), hashlib.sha256(text.encode()).hexdigest())
            for text, keys in groups.items() for key in keys}


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.equal_documents(spark, small_dir).collect()} == expected(texts)


def test_small_buckets_and_equal_hashes(spark, monkeypatch):
    """Reading tasks that forget after every batch, buckets of a few texts, and hashes that often collide."""
    monkeypatch.setattr(ed, "BUCKET", 40)
    monkeypatch.setattr(ed, "HELD", 0)
    monkeypatch.setattr(ed.F, "xxhash64", lambda body: (ed.F.length(body) % 3).cast("bigint") * 2 ** 61)
    rng = np.random.default_rng(2)
    texts = {int(i): " \t"[i % 2] + "ab"[i % 2] * int(n) for i, n in enumerate(rng.integers(0, 30, 300))}
    texts[300] = "hot"
    texts |= {i: "hot" for i in range(301, 500)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in ed.exact_duplicates(df).collect()} == expected(texts)


def test_odd_rows(spark):
    rows = [(3, None, 1), (2, "", 1), (5, " ", 1), (6, "\n\t", 1), (None, "x", 1), (None, "x", 1), (7, "y", 1), (7, "y", 2),
            (None, "y", 1), (8, "é ", 1), (9, "z " * 300_000, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, entry int").repartition(4)
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in ed.exact_duplicates(df).collect())
    assert got == [(0, 0, 2, False), (0, 0, 2, True), (0, 7, 3, False), (2, 2, 2, True), (3, 2, 2, False),
                   (5, 5, 2, True), (6, 5, 2, False), (7, 7, 3, False), (7, 7, 3, True), (8, 8, 1, True), (9, 9, 1, True)]
    assert ed.exact_duplicates(df.limit(0)).count() == 0


def test_directory_splits_overfull_buckets_only():
    sizes = np.random.default_rng(1).integers(0, 20, 256)
    sizes[77] = 1000  # as deep as it gets
    buckets = ed.directory(sizes, 100)
    for bucket in set(buckets.tolist()):
        own = np.flatnonzero(buckets == bucket)
        assert len(own) & len(own) - 1 == 0 and own[0] % len(own) == 0 and len(own) == own[-1] - own[0] + 1
        assert sizes[own].sum() <= 100 or len(own) == 1
        if len(own) < 256:  # the bucket it was split from was overfull
            first = own[0] // (2 * len(own)) * 2 * len(own)
            assert sizes[first:first + 2 * len(own)].sum() > 100
    assert set(ed.directory(sizes, 10_000).tolist()) == {0}
