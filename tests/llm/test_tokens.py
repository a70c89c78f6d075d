"""Encoding, decoding and counting against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import byte_bpe, jobs, token_counts
from gridcast.llm.pretokens import read_ranks, tokenizer_folder
from gridcast.sources.tables import read_table

tiktoken = pytest.importorskip("tiktoken")
tokenizers = pytest.importorskip("tokenizers")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Made up for the tests: white space of all kinds, marks, special strings and very long pieces.
TEXTS = [None, "", " ", "\n\n  x ", "It's   the end  .\u0085\ta", "naïve Ünïcödé ½ ٣٤ 漢字かな交じり", "a" * 3000,
         "héé" * 900, "=" * 501 + " " * 77, "<|endoftext|>", "x <|endoftext|>  <|endoftext|>y", "é 👩‍👩‍👧 \x00\x1c\x1f|",
         "same text", "same text", "ab " * 5000, "I'LL we'll 'sss ''", "﻿BOM​ zero ᠎"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, digest int")


def test_encode_and_decode_odd_texts(odd, ranks, encoding):
    encoded = byte_bpe.encode(odd, ranks)
    assert encoded.columns == [*odd.columns, "token_ids"]
    for row in byte_bpe.decode(encoded, ranks).collect():
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_round_trip_is_encode_and_decode(odd, ranks):
    plain = byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks)
    want = [(r.text, r.token_ids, bytes(r.decoded) == (r.text or "").encode()) for r in plain.collect()]
    assert [(r.text, r.token_ids, r.decodes) for r in byte_bpe.round_trip(odd, ranks).collect()] == want


def test_decode_odd_ids(spark, ranks):
    ids = spark.createDataFrame([(None,), ([],), ([None, 10**6, ranks[b" the"]],)], "token_ids array<int>")
    assert [r.decoded and bytes(r.decoded) for r in byte_bpe.decode(ids, ranks).collect()] == [None, b"", b" the"]


def test_digest_of_documents(spark, small_dir, encoding):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    rows = jobs.encode_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encoding.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="abhetn éß", min_size=1, max_size=60))
def test_merge_piece_is_the_library_merge(ranks, encoding, text):
    assert byte_bpe.merge_piece(text.encode(), ranks) == encoding._core_bpe.encode_single_piece(text.encode())


def test_count_odd_texts(odd, library):
    path = os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
    for row in token_counts.token_counts(odd, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:40]
        assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 512)


def test_count_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    for row in jobs.count_tokens(spark, small_dir).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)


def test_empty_table(odd, ranks):
    none = odd.limit(0)
    assert byte_bpe.digest(none, ranks).count() == 0
    assert byte_bpe.encode(none, ranks).count() == 0
    assert token_counts.token_counts(none, os.path.join(tokenizer_folder(), "byte_bpe_50k.json")).count() == 0
