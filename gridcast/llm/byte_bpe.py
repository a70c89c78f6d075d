"""Byte-level BPE encoding and decoding of whole texts.

Spark splits every text into pieces. Tasks encode each distinct piece of a batch once: starting from
its single bytes, the adjacent pair whose joined bytes have the lowest rank is merged until no joined
pair has a rank. The documents' ids are then put together from the encoded pieces. Decoding looks up
the bytes of each id and concatenates them.

The rank table goes to every task; it is as large as the vocabulary file, whatever the input size.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import list_lengths
from gridcast.llm.pretokens import pieces
from gridcast.session import ship_package

# Bytes that a worker spends on remembering encoded pieces between batches; beyond it, it starts anew.
MEMORY = 60_000_000
ENTRY = 300   # bytes of a remembered piece besides its own text, about


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece. A heap keeps the candidate merges, so long pieces stay cheap."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))   # where the token that starts at a position ends; 0 once merged away
    before = list(range(-1, size))   # start of the token before the one that starts at a position
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of its two tokens has been merged since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(piece[start:end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
        if start and (rank := ranks.get(piece[before[start]:stop])) is not None:
            heapq.heappush(heap, (rank, before[start], stop))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the array of token ids of each text.

    Null and empty texts get an empty array. Every other column stays; ``output`` replaces a column
    of that name. Rows, repeated ones included, are encoded each for itself, so the order of rows and
    ties don't matter. An empty table gives an empty table.
    """
    split = df.withColumn(output, pieces(F.coalesce(F.col(text), F.lit(""))))
    return _per_piece(split, output, "array<int>", ranks, _Ids)


def digest(df: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode its ids again, and return the token count and both digests.

    Columns: ``key``, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256 (of
    the decoded bytes), in lowercase hex. Null texts count as empty.
    """
    split = df.select(key, pieces(F.coalesce(F.col(text), F.lit(""))).alias("digest"))
    kind = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    return _per_piece(split, "digest", kind, ranks, _Digests).select(key, "digest.*")


def round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", output: str = "token_ids",
               same: str = "decodes") -> DataFrame:
    """Add the token ids of each text, and whether they decode to its very bytes.

    As ``encode`` and ``decode`` one after the other, in one step. Null texts count as empty.
    """
    split = df.drop(output, same).withColumn("__round", pieces(F.coalesce(F.col(text), F.lit(""))))
    done = _per_piece(split, "__round", "struct<ids:array<int>,same:boolean>", ranks, _RoundTrip)
    return done.withColumns({output: F.col("__round.ids"), same: F.col("__round.same")}).drop("__round")


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the decoded bytes of each array of token ids.

    A null array gives null and an empty one no bytes. An id that the vocabulary lacks, or a null
    id, stands for no bytes. Every other column stays.
    """
    ship_package(df.sparkSession)
    pieces_of = {rank: token for token, rank in ranks.items()}
    schema = df.drop(output).withColumn(output, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if row is None else b"".join([pieces_of.get(i, b"") for i in row])
                    for row in batch.column(ids).to_pylist()]
            kept = [n for n in batch.schema.names if n != output]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(rows, pa.binary())],
                                             [*kept, output])

    return df.mapInArrow(run, schema)


class _Ids:
    """Documents as lists of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def piece(self, piece: bytes) -> list[int]:
        return merge_piece(piece, self.ranks)

    def documents(self, encoded: list[list[int]], lengths) -> pa.Array:
        rows, start = [], 0
        for n in lengths:
            rows.append([i for ids in encoded[start:start + n] for i in ids])
            start += n
        return pa.array(rows, pa.list_(pa.int32()))


class _Digests:
    """Documents as token counts and digests of ids and decoded bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces_of = {rank: token for token, rank in ranks.items()}

    def piece(self, piece: bytes) -> tuple[int, bytes, bytes]:
        ids = merge_piece(piece, self.ranks)
        return len(ids), b" ".join([b"%d" % i for i in ids]), b"".join([self.pieces_of[i] for i in ids])

    def documents(self, encoded: list[tuple[int, bytes, bytes]], lengths) -> pa.Array:
        counts, ids, decoded, start = [], [], [], 0
        for n in lengths:
            own = encoded[start:start + n]
            counts.append(sum([e[0] for e in own]))
            ids.append(hashlib.sha256(b" ".join([e[1] for e in own])).hexdigest())
            decoded.append(hashlib.sha256(b"".join([e[2] for e in own])).hexdigest())
            start += n
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])


class _RoundTrip(_Ids):
    """Documents as lists of ids, and whether every piece of theirs decodes to itself."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.pieces_of = {rank: token for token, rank in ranks.items()}

    def piece(self, piece: bytes) -> tuple[list[int], bool]:
        ids = merge_piece(piece, self.ranks)
        return ids, b"".join([self.pieces_of[i] for i in ids]) == piece

    def documents(self, encoded: list[tuple[list[int], bool]], lengths) -> pa.Array:
        same, start = [], 0
        for n in lengths:
            same.append(all([e[1] for e in encoded[start:start + n]]))
            start += n
        return pa.StructArray.from_arrays([super().documents([e[0] for e in encoded], lengths), pa.array(same, pa.bool_())],
                                          ["ids", "same"])


def _per_piece(df: DataFrame, column: str, kind: str, ranks: dict[bytes, int], rows: type) -> DataFrame:
    """Replace a column of pieces by what ``rows`` makes of the encoded pieces of each document."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = df.withColumn(column, F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form, known, held = rows(shared.value), {}, 0
        for batch in batches:
            lists = batch.column(column)
            words = lists.flatten().dictionary_encode()
            if held > MEMORY:
                known, held = {}, 0
            distinct = []
            for word in words.dictionary.cast(pa.binary()).to_pylist():
                if (encoded := known.get(word)) is None:
                    encoded = known[word] = form.piece(word)
                    held += len(word) + ENTRY
                distinct.append(encoded)
            encoded = [distinct[i] for i in words.indices.to_numpy(zero_copy_only=False).tolist()]
            result = form.documents(encoded, list_lengths(lists).tolist())
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([result if n == column else batch.column(n) for n in names], names)

    return df.mapInArrow(run, schema)
