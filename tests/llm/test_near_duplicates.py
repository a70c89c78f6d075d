"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import jobs
from gridcast.llm import near_duplicates as nd
from gridcast.llm.components import components
from gridcast.sources.tables import read_table
from tests.conftest import data_root


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def check(spark, texts, width, percent):
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, id string, component int")
    result = {r.doc_id: r for r in nd.near_duplicates(df, width=width, percent=percent).collect()}
    want = groups(texts, width, percent)
    assert {i: r.component_id for i, r in result.items()} == want
    assert {i: r.n_shingles for i, r in result.items()} == {i: len(shingles(t, width)) for i, t in texts.items()}
    assert all(r.kept == (i == r.component_id) for i, r in result.items())


def test_odd_texts(spark):
    texts = [None, "", " \n ", "one", "ONE", "one two", "one\x0btwo", "\xa0", "É a b c", "é a b c", "a b c d " * 4000,
             "A b c d " * 4000, "\x1cone", "one"]
    check(spark, dict(enumerate(texts)), 3, 85)


def test_edited_copies(spark):
    rng = random.Random(3)

    def word() -> str:
        return f"w{rng.randrange(4000)}"

    texts = {}
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(4, 120))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts[rng.randrange(10**6)] = " ".join(copy)
    check(spark, texts, 3, 85)
    check(spark, texts, 5, 80)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 6)
    monkeypatch.setattr(nd, "LEVELS", ((2, 3, 4), (2, 3, 4)))
    rng = random.Random(5)
    base = [f"b{i}" for i in range(200)]
    texts = {i: " ".join(base[:k] + [f"n{i}"] + base[k + 1:]) for i in range(60) for k in [rng.randrange(200)]}
    check(spark, texts | {100 + i: f"other text number {i} here" for i in range(20)}, 3, 85)


def test_blocks_of_a_large_node(spark):
    """All outside the largest component meet all others, without a copy for every few of them."""
    n, n_home = 1500, 900
    rows = [(7, i, 0 if i < n_home else i, 0, n, n_home) for i in range(n)]
    large = spark.createDataFrame(rows, "node bigint, id bigint, component bigint, home bigint, n bigint, n_home bigint")
    sets = spark.createDataFrame([(i, 50) for i in range(n)], "id bigint, n_shingles bigint")
    blocks = defaultdict(set)
    for r in nd._outsiders(large, sets).collect():
        blocks[r.node].add(r.id)
    met = defaultdict(set)
    for block in blocks.values():
        for i in block:
            met[i] |= block
    assert all(met[i] == set(range(n)) for i in range(n_home, n))
    assert sum(map(len, blocks.values())) < 8 * n
    longer = nd._outsiders(large, sets.withColumn("n_shingles", F.lit(9 * nd.LONG)))
    assert longer.groupBy("node").count().agg(F.max("count")).first()[0] < 100


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = {r.doc_id: r.component_id for r in jobs.near_duplicate_documents(spark, small_dir).collect()}
    assert got == groups(texts, 3, 85)


def test_links_of_a_larger_folder(spark):
    """Every document whose id is divisible by 50 with all that it is linked to."""
    folder = os.path.join(data_root(), "sf0.1")
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holders[shingle].append(i)
    group = {r.doc_id: r.component_id for r in jobs.near_duplicate_documents(spark, folder).collect()}
    joined = []
    for i in (i for i in sets if i % 50 == 0):
        shared = Counter(j for shingle in sets[i] for j in holders[shingle] if j != i)
        joined += [group[i] == group[j] for j, both in shared.items() if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both)]
    assert len(joined) > 50 and sum(joined) >= 0.98 * len(joined)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = np.random.default_rng(seed)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 60, (40, 2))] + [(i, i + 1) for i in range(100, 130)]
    label = {i: i for link in links for i in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: c for i, c in label.items() if any(i in link and link[0] != link[1] for link in links)}


def test_removal_of_repeated_and_missing_keys(spark):
    rows = [(2, "a b c d e f g"), (2, "a b c d e f g"), (1, "A b c d e f g"), (None, "a b c d e f g"), (None, "h i j k l m"),
            (None, "h i j k l m"), (3, None), (3, None), (4, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in nd.remove_near_duplicates(df).select("doc_id", "text").collect()]
    assert sorted(left, key=str) == sorted([(1, "A b c d e f g"), (None, "h i j k l m"), (3, None), (4, None), (None, None)], key=str)
