"""Packed rows hold every document exactly once."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridcast.llm import packing
from gridcast.llm.byte_bpe import decode
from gridcast.llm.pretokens import read_ranks, tokenizer_folder


@given(st.lists(st.integers(0, 70), max_size=60), st.integers(1, 33))
def test_best_fit_decreasing(sizes, length):
    rows = packing.pack(sizes, length)
    pieces = sorted(p for row in rows for p in row)
    for document, size in enumerate(sizes):
        own = [(start, end) for d, start, end in pieces if d == document]
        assert [i for start, end in own for i in range(start, end)] == list(range(size))
    assert all(sum(end - start for _, start, end in row) <= length for row in rows)
    # The same choices by trying every open row.
    room, used = [], sum(s // length for s in sizes)
    for size in sorted((s % length for s in sizes if s % length), reverse=True):
        fits = [i for i, r in enumerate(room) if r >= size]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= size
        else:
            room.append(length - size)
    assert len(rows) == used + len(room)


def test_documents_come_back(spark):
    texts = [None, "", "one two", "many words " * 900, "ünïcode 漢字", "one two", *[f"text {i} " * (i % 50) for i in range(200)]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    path = os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(df, path, length=128).collect()
    pieces = {}
    for row in rows:
        ids = np.frombuffer(row.input_ids, "<u2")
        assert len(ids) == 128 and row.cu_seqlens[-1] == row.n_tokens
        assert row.position_resets == row.cu_seqlens[:len(row.position_resets)]
        for start, end, doc, at in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_starts):
            pieces.setdefault(doc, []).append((at, ids[start:end].tolist()))
    joined = [(doc, [i for _, ids in sorted(own) for i in ids]) for doc, own in pieces.items()]
    assert all(ids[-1] == 50256 and 50256 not in ids[:-1] for _, ids in joined)
    back = decode(spark.createDataFrame(joined, "doc_id bigint, token_ids array<int>"), read_ranks(path))
    assert {r.doc_id: bytes(r.decoded).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert packing.pack_documents(df.limit(0), path).count() == 0
