"""Runs of repeated words against trying every period."""

from __future__ import annotations

import numpy as np

from gridcast.llm import jobs
from gridcast.llm.periodic_runs import find_runs, periodic_runs


def expected(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in expected(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng: np.random.Generator) -> list[int]:
    """Few distinct words, often with a periodic stretch inside."""
    words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60)).tolist()
    part = rng.integers(0, 4, rng.integers(1, 7)).tolist()
    return words + part * int(rng.integers(0, 8)) + part[:int(rng.integers(0, 7))] + words[:int(rng.integers(0, 9))]


def test_many_texts_at_once():
    rng = np.random.default_rng(5)
    for _ in range(400):
        texts = [random_words(rng) for _ in range(rng.integers(1, 5))]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        offsets = np.cumsum([0, *(len(t) for t in texts)])
        start, end, period = find_runs(np.array(sum(texts, []), np.int64), owner)
        assert list(zip(start, end - start, period)) == [
            (s + offset, length, p) for t, offset in zip(texts, offsets) for s, length, p in expected(t)]


def test_texts(spark):
    rng = np.random.default_rng(6)
    names = ["Tea", "tea", "é", " "]  # compared as they stand; U+00A0 is no space character here
    texts = {i: "\t ".join(names[w] for w in random_words(rng)) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n ", 203: "one", 204: "  so " * 6, 205: "a b c " * 60_000, 206: "x y " * 4 + "x z"}
    rows = [(i, t, [0]) for i, t in texts.items()] + [(206, texts[206], [1]), (None, "no " * 7, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs array<int>").repartition(3)
    result = periodic_runs(df).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id is not None and row.doc_id != 205:
            words = (texts[row.doc_id] or "").split(" ") if row.doc_id == 202 else [
                w for w in (texts[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ")]
            words = [w.strip("\n") for w in words if w.strip("\n")]
            assert [tuple(r) for r in row.runs] == expected(words), row.doc_id
            assert row.collapsed == collapsed(words)
    long = next(r for r in result if r.doc_id == 205)
    assert [tuple(r) for r in long.runs] == [(0, 180_000, 3)] and long.collapsed == "a b c"
    assert periodic_runs(df.limit(0)).count() == 0


def test_largest_run(spark):
    df = spark.createDataFrame([(1, "a " * 6 + "b " + "c d " * 7 + "e " + "f g " * 7), (2, "no repeats here")],
                               "doc_id bigint, text string")
    rows = {r.doc_id: r for r in jobs.repeated_passages(spark, df).collect()}
    assert tuple(rows[1])[1:6] == (3, 7, 14, 2, 7000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256.startswith("e3b0c442")
