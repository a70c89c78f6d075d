"""Contamination against sliding every item over every document."""

from __future__ import annotations

import hashlib
import re

from gridcast.llm import decontamination, jobs
from gridcast.sources.tables import read_table


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        sought = words(item_text)
        size = min(13, len(sought))
        windows = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found), 20 * len(hit) >= len(own) and bool(hit)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(30))
    items = [(1, long), (2, "Short ONE"), (3, None), (4, "..."), (None, "lonely item"), (10, "É"), (5, "a b c d e f g h"),
             (1, long), (6, "short one")]
    texts = [None, "", "short", "a short-one, here", "É é", long, "x " * 400 + long, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14",
             "w3 w4 w5 w6 w7 w8 W9 w10 w11 w12 w13 w14 w15!", "a a b c d e f g h h", "a lonely item", "Kelvin K", long, "x y " * 9000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, item int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(docs, bench).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"], rows[i].contaminated) == expected(text, items), text
    clean = decontamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in rows.items() if not r.contaminated}
    none = bench.limit(0)
    assert {(r.n_hit, r.contaminated) for r in decontamination.contamination(docs, none).collect()} == {(0, False)}
    assert decontamination.contamination(docs.limit(0), bench).count() == 0


def test_remove_without_keys(spark):
    copied, own = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(30))
    rows = [(1, copied), (2, own), (None, copied), (None, own), (None, own), (None, None), (None, ""), (3, None)]
    docs = spark.createDataFrame([(text, n) for n, text in rows], "text string, doc_id bigint")
    clean = decontamination.remove_contaminated(docs, spark.createDataFrame([("q", copied)], "item_id string, text string"))
    assert clean.columns == docs.columns
    key = lambda r: (r[0] or 0, str(r[1]))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=key) == sorted((r for r in rows if r[1] != copied), key=key)


def test_documents(spark, small_dir):
    items = [tuple(r) for r in read_table(spark, small_dir, "benchmark").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    rows = jobs.benchmark_contamination(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, found, contaminated = expected(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(found), contaminated)
        assert row.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert any(r.n_hit for r in rows)
