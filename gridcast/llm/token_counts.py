"""Counting tokens without keeping them: all distinct pieces of a batch are merged at the same time.

The pieces' symbols lie one after another in one array. In each step every piece finds its own
lowest-ranked adjacent pair and merges all its occurrences; pieces without a mergeable pair are done.
Their numbers of surviving symbols, summed over a document's pieces, are its token count.

The merge table goes to every task; it is as large as the vocabulary file, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import list_lengths, segment_sums, text_bytes
from gridcast.llm.pretokens import byte_characters, pieces, read_merges
from gridcast.session import ship_package

NO_PAIR = np.int32(2**31 - 1)
# Counted pieces that a worker remembers between batches; beyond it, it starts anew.
MEMORY = 1_000_000


class MergeTable:
    """The merges of a vocabulary as sorted pair keys with their ranks and resulting symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values(), default=0) + 1
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
                         np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_PAIR).astype(np.int32)
        self.merged = np.append(pairs[order, 2], 0).astype(np.int32)
        self.bytes = np.zeros(256, np.int32)
        for character, byte in byte_characters().items():
            self.bytes[byte] = vocabulary[character]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in the table and rank of each pair; NO_PAIR where the vocabulary doesn't merge it."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        return at, np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)


def count_symbols(offsets: np.ndarray, data: np.ndarray, table: MergeTable) -> np.ndarray:
    """Number of tokens of each piece; piece i is data[offsets[i]:offsets[i+1]]."""
    lengths = np.diff(offsets)
    counts = lengths.copy()
    active = np.flatnonzero(lengths > 1)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    live = lengths[owner] > 1
    symbols, owner = table.bytes[data[live]], np.searchsorted(active, owner[live])
    while len(active):
        at, rank = table.find(symbols[:-1], symbols[1:])
        rank[owner[:-1] != owner[1:]] = NO_PAIR
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(np.append(rank, NO_PAIR), starts)
        chosen = (rank == lowest[owner[:-1]]) & (rank != NO_PAIR)
        # Of overlapping occurrences, as in "aaaa", every second one from the left is merged.
        index = np.arange(len(chosen))
        begins = chosen & ~np.append(False, chosen[:-1])
        run = np.maximum.accumulate(np.where(begins, index, 0))
        first = np.flatnonzero(chosen & ((index - run) % 2 == 0))
        symbols[first] = table.merged[at[first]]
        stays = np.ones(len(symbols), bool)
        stays[first + 1] = False
        symbols, owner = symbols[stays], owner[stays]
        left = np.bincount(owner, minlength=len(active))
        counts[active] = left
        going = (lowest != NO_PAIR) & (left > 1)
        stays = going[owner]
        symbols, owner, active = symbols[stays], (np.cumsum(going) - 1)[owner[stays]], active[going]
    return counts


def token_counts(df: DataFrame, path: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Bytes and tokens of each text under a JSON byte-level BPE vocabulary.

    Columns: ``key``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens). The vocabulary's
    special strings inside a text are one token each; none is added. Null and empty texts have 0
    tokens. Each row is counted for itself, repeated ones too; an empty table gives no rows.
    """
    vocabulary, merges, special = read_merges(path)
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(MergeTable(vocabulary, merges))
    value = F.coalesce(F.col(text), F.lit(""))
    if special:
        quoted = "|".join("\\Q" + s + "\\E" for s in sorted(special, key=len, reverse=True))
        parts = F.split(value, quoted, -1)
        found = F.when(value.rlike(quoted), F.flatten(F.transform(parts, pieces))).otherwise(pieces(value))
        n_special = F.when(value.rlike(quoted), F.size(parts) - 1).otherwise(0)
    else:
        found, n_special = pieces(value), F.lit(0)
    split = df.select(key, F.octet_length(value).cast("bigint").alias("n_bytes"),
                      n_special.cast("bigint").alias("n_special"), found.alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = shared.value, {}
        for batch in batches:
            words = batch.column("pieces").flatten().dictionary_encode()
            if len(known) > MEMORY:
                known = {}
            distinct = words.dictionary.to_pylist()
            new = [w for w in distinct if w not in known]
            if new:
                known.update(zip(new, count_symbols(*text_bytes(pa.array(new)), table).tolist()))
            each = np.array([known[w] for w in distinct], np.int64)
            total = segment_sums(each[words.indices.to_numpy(zero_copy_only=False)] if len(each) else each,
                                 list_lengths(batch.column("pieces")))
            total = total + batch.column("n_special").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("n_bytes"), pa.array(total), pa.array(total > limit)],
                [key, "n_bytes", "n_tokens", "over_limit"])

    schema = split.select(key, "n_bytes", F.lit(0).cast("bigint").alias("n_tokens"),
                          F.lit(True).alias("over_limit")).schema
    return split.mapInArrow(run, schema)
