"""Packing tokenized documents into rows of equal length for training.

Documents longer than a row are cut into full rows and a rest, so nothing is lost. The pieces of a window
of documents are then placed from long to short, each into the row with the least room that still takes
it; a segment tree over the amounts of room finds that row. Every task packs its own documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import text_column
from gridcast.llm.pretokens import read_ranks
from gridcast.session import ship_package

WINDOW = 4_000_000  # tokens that are packed together, which bounds a task's memory
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Room:
    """Open rows by the room they have left; a tree of counts finds the tightest that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, row)`` with the least room of at least ``size``."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:      # a right child: go on above it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Rows of pieces ``(document, start, end)``; together the pieces are every document, once."""
    rows, rests = [], []
    for document, size in enumerate(sizes):
        full = size - size % length
        rows += [[(document, start, start + length)] for start in range(0, full, length)]
        if full < size:
            rests.append((document, full, size))
    room = Room(length)
    for piece in sorted(rests, key=lambda p: (p[1] - p[2], p[0])):
        size = piece[2] - piece[1]
        left, row = room.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > size:
            room.add(left - size, row)
    return rows


def pack_documents(df: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 50256,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize texts and pack them into rows of ``length`` ids, a document's end marked by ``end_id``.

    Columns of each row: input_ids (little-endian 16-bit ids, 32-bit if the vocabulary needs them, so
    the rows of a file are a matrix; ``end_id`` fills up), n_tokens, cu_seqlens (0 and the end of each
    piece), position_resets (where positions start from 0 again: each piece and the filling), doc_ids
    and doc_starts (which document each piece is from, and its first token there). Null and empty texts
    are documents of an end mark only. Repeated rows are packed each for itself; an empty table gives
    no rows; other columns are not read.
    """
    import tiktoken

    ranks = read_ranks(ranks_path)
    kind = np.dtype("<u2" if max(len(ranks), end_id) < 2**16 else "<u4")
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def rows_of(ids: list[np.ndarray], keys: list) -> pa.RecordBatch:
        columns = {name: [] for name in ("input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_starts")}
        for row in pack([len(x) for x in ids], length):
            parts = [ids[d][start:end] for d, start, end in row]
            ends = np.cumsum([0, *map(len, parts)]).tolist()
            filling = np.full(length - ends[-1], end_id, kind)
            columns["input_ids"].append(np.concatenate([*parts, filling]).tobytes())
            columns["n_tokens"].append(ends[-1])
            columns["cu_seqlens"].append(ends)
            columns["position_resets"].append(ends if len(filling) else ends[:-1])
            columns["doc_ids"].append([keys[d] for d, _, _ in row])
            columns["doc_starts"].append([start for _, start, _ in row])
        kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds)], list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        ids, keys, held = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column("id").to_pylist(), text_column(batch, "text").to_pylist()):
                ids.append(np.array([*encoding.encode_ordinary(value), end_id], kind))
                keys.append(name)
                held += len(ids[-1])
                if held >= WINDOW:
                    yield rows_of(ids, keys)
                    ids, keys, held = [], [], 0
        if ids:
            yield rows_of(ids, keys)

    return df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
             "doc_ids array<bigint>, doc_starts array<bigint>")
