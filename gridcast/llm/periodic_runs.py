"""Stretches of a text that repeat the same few words over and over, and the text without the repeats.

A run is found from its last square: two equal blocks of q words side by side, followed by a word that
ends the repetition. Both blocks start suffixes that agree in exactly q words, so they lie in one
interval of the suffix array whose common prefix has q words, in different children of it. For each
interval, the suffixes of all children but the largest look q words ahead and back, and the inverse
suffix array tells whether that suffix is in the interval too. Each square found is then moved to the
left as far as the words agree, which gives the whole run.

Only words in groups of five that occur again in the same text can belong to a run, so the suffix array
is built over those alone. All steps work on many texts at once as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import text_bytes
from gridcast.llm.shingles import BYTES_AT_ONCE, FACTORS, mix
from gridcast.session import ship_package

SHORTEST = 6   # words of a run, at least
POWER = 4      # and so many periods
GROUP = 5      # every group of so many words of a run occurs in it twice
SPACES = r"[\x20\x09-\x0D]+"


def _dense(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def _block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all blocks of 1, 2, 4, ... symbols, until they tell all suffixes apart.

    Each array ends with one more entry that equals no rank: the empty suffix.
    """
    n, step, levels = len(symbols), 1, [_dense(symbols)]
    while levels[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - step] = levels[-1][step:] + 1
        levels.append(_dense(levels[-1] * (n + 1) + after))
        step *= 2
    return [np.append(level, -1) for level in levels]


def _common_prefix(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of symbols in which the suffixes at ``a`` and at ``b`` agree."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        total += (levels[k][a + total] == levels[k][b + total]).astype(np.int64) << k
    return total


def _intervals(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix of the interval around each boundary ``at``, in which no common prefix is shorter."""
    least = [np.append(lcp, -1)]
    while 2 << len(least) - 1 <= len(lcp):
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    first, last, depth = at.copy(), at + 1, lcp[at]
    for k in reversed(range(len(least))):
        room = first >= 1 << k
        first -= (room & (least[k][np.where(room, first - (1 << k), 0)] >= depth)).astype(np.int64) << k
        room = last < len(least[k])
        last += (room & (least[k][np.where(room, last, 0)] >= depth)).astype(np.int64) << k
    return first - 1, last - 1


def _last_squares(symbols: np.ndarray, levels: list[np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and block length of every square that the next symbol does not continue."""
    n, place = len(symbols), levels[-1]
    suffixes = np.empty(n, np.int64)
    suffixes[place[:n]] = np.arange(n)
    lcp = np.concatenate([[-1], _common_prefix(levels[:-1], suffixes[:-1], suffixes[1:])])
    at = np.flatnonzero((lcp > 0) & (lcp <= longest))
    first, last = _intervals(lcp, at)
    depth = lcp[at]
    order = np.lexsort((at, depth, first))
    at, first, last, depth = at[order], first[order], last[order], depth[order]
    # One child ends at each boundary of an interval, and one more at the interval's end.
    opens = np.ones(len(at), bool)
    opens[1:] = (first[1:] != first[:-1]) | (depth[1:] != depth[:-1])
    closes = np.append(opens[1:], True)[:len(at)]
    start = np.concatenate([np.where(opens, first, np.concatenate([[0], at[:-1]])[:len(at)]), at[closes]])
    end = np.concatenate([at, last[closes] + 1])
    owner = np.cumsum(opens) - 1
    owner = np.concatenate([owner, owner[closes]])
    first, last, depth = first[opens], last[opens], depth[opens]
    order = np.lexsort((end - start, owner))
    small = order[:-1][owner[order[1:]] == owner[order[:-1]]]  # all but the largest child of each
    size, owner = (end - start)[small], owner[small]
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    here = suffixes[np.repeat(start[small], size) + inside]
    owner = np.repeat(owner, size)
    shift = depth[owner]
    ended = np.append(symbols, -1)
    found = []
    for other, left in ((here + shift, here), (here - shift, here - shift)):
        fits = (left >= 0) & (left + 2 * shift <= n)
        rank = place[np.where(fits, other, 0)]
        fits &= (rank >= first[owner]) & (rank <= last[owner])
        left, block = left[fits], shift[fits]
        breaks = ended[left + block] != ended[left + 2 * block]
        found.append((left[breaks], block[breaks]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start, then period.

    ``words`` are numbers that stand for the words of many texts one after the other, ``owner`` is the
    text of each. No run crosses two texts.
    """
    none = np.empty(0, np.int64)
    count = len(words) - GROUP + 1
    if count < 2:
        return none, none, none
    groups = owner[:count].astype(np.uint64)
    for i in range(GROUP):
        groups = groups * FACTORS[GROUP] + words[i:i + count].astype(np.uint64) * FACTORS[i]
    whole = np.flatnonzero(owner[:count] == owner[GROUP - 1:])
    groups = mix(groups[whole])
    order = np.argsort(groups)
    same = groups[order[1:]] == groups[order[:-1]]
    again = whole[np.concatenate([order[1:][same], order[:-1][same]])]
    if not len(again):
        return none, none, none
    covered = np.zeros(len(words) + 1, np.int64)
    covered += np.bincount(again, minlength=len(covered)) - np.bincount(again + GROUP, minlength=len(covered))
    place = np.flatnonzero(np.cumsum(covered)[:-1])
    breaks = np.append(True, (np.diff(place) > 1) | (np.diff(owner[place]) > 0))
    part = np.cumsum(breaks) - 1
    # Words of different stretches never count as equal, so nothing is found across their borders.
    symbols = part * (int(words.max()) + 1) + words[place]
    levels = _block_ranks(symbols)
    start, period = _last_squares(symbols, levels, int(np.bincount(part).max()) // POWER)
    end = start + 2 * period
    for k in reversed(range(len(levels))):
        before = start - (1 << k)
        agrees = (before >= 0) & (levels[k][np.maximum(before, 0)] == levels[k][np.maximum(before, 0) + period])
        start = np.where(agrees, before, start)
    long = end - start >= np.maximum(SHORTEST, POWER * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))  # a multiple of a run's period gives the same stretch again
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, period, length = start[order], period[order], (end - start)[order]
    return place[start], place[start] + length, period


def _without_repeats(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs and shortened text of each text, in which every word is followed by one space."""
    ends = np.flatnonzero(data == 0x20) + 1
    bounds = np.concatenate([[0], ends])
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    first = np.searchsorted(ends, offsets, "right")  # first word of each text
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    start, end, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), owner)
    repeats = np.bincount(start + period, minlength=len(ends) + 1) - np.bincount(end, minlength=len(ends) + 1)
    stays = np.cumsum(repeats)[:-1] == 0
    kept = np.flatnonzero(stays)
    text = np.repeat(stays, np.diff(bounds))
    last = np.searchsorted(kept, first[1:]) - 1  # a text's first word always stays
    text[ends[kept[last[np.diff(first) > 0]]] - 1] = False
    sizes = np.concatenate([[0], np.cumsum(text)])[offsets]
    short = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                  [None, pa.py_buffer(sizes), pa.py_buffer(data[text])])
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner[start]], end - start, period)],
                                      ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), runs), short.cast(pa.string())


def periodic_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    A run is a stretch of words with the smallest period q (words q apart are the same) that no
    neighbouring word continues, with at least six words and four periods. Words lie between space
    characters (0x20, 0x09-0x0D), count from 0 and are compared as they stand.

    Columns: ``key``; ``runs``, an array of start, length and period in words, by start, then period; and
    ``collapsed``, the words that no run holds after its first q words, joined by one space. Every row of
    ``df`` gives one row, repeated ones and those without a key too. Null, empty and blank texts have no
    runs and an empty text. Other columns are not read, and an empty table gives no rows. A text is
    worked on whole in one task, in about 250 bytes of memory for each word that may belong to a run.
    """
    ship_package(df.sparkSession)
    spaced = F.ltrim(F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), SPACES, " "))
    rows = df.select(F.col(key).alias("key"), spaced.alias("words"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("words"))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
                part = _without_repeats(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, last - first), *part],
                                                 ["key", "runs", "collapsed"])
                first = last

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(find, f"key {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                 "collapsed string").withColumnRenamed("key", key)
