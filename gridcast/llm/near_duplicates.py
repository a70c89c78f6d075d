"""Near-duplicate documents by a chosen-path similarity join on word shingles.

1. Each document gets its shingle set, and a sketch of minwise hashes: two documents agree in a sketch
   place with the probability of their similarity. Documents with equal sets are joined at once.
2. Every tree starts with all distinct sets in one node. A node picks sketch places, as many as
   1 / threshold on average, and sends each document to one child for each picked place, by the
   document's value there. So similar documents are likely to stay together in some path.
3. A node with few documents is a leaf: its documents are compared exhaustively on their full sets.
   A node that stays large is cut into small ones: at first at random, which joins large groups of copies;
   later so that whatever is outside its largest component meets all the rest.
4. Independent trees repeat this until a link at the threshold is found with the wanted recall. Nodes
   whose documents are in one component already are left out.

Only links that connect something new leave a task, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrow import sorted_groups, text_column
from gridcast.llm.components import components
from gridcast.llm.shingles import FACTORS, shingle_sets
from gridcast.llm.stored import stored
from gridcast.session import ship_package

SKETCH = len(FACTORS)
# Levels at which the nodes of each pass are measured. In the second, documents that only happen to share
# a value or two with a large group must have left it before, or the whole group would stay with them.
LEVELS = (2, 3, 4), (4, 8, 12)
LEAF = 100            # most documents of a leaf
LONG = 1000           # shingles for which a document takes up one more place in a block of a large node
TREES = (2, 10)       # trees of each pass: the first joins the large groups, the second finds the rest
SMALL_ROWS = 1_000_000  # a table of row numbers up to this long (24 MB) is broadcast


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The minwise hash of a set under each of the hash functions."""
    lowest = np.full(SKETCH, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(lowest, (FACTORS[:, None] * shingles[start:start + 4096]).min(axis=1), out=lowest)
    return (lowest >> np.uint64(33)).astype(np.int32)


def describe(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Columns: id, n_shingles, set_id (equal for equal sets, null for empty ones) and sketch."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches = [], [], []
            for shingles in shingle_sets(text_column(batch, "text"), width):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(sketch(shingles))
            values = np.concatenate(sketches) if sketches else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH, pa.array(values))],
                ["id", "n_shingles", "set_id", "sketch"])

    texts = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(run, "id bigint, n_shingles bigint, set_id binary, sketch array<int>")


def _children(node: Column, values: Column, threshold: float) -> Column:
    """The nodes below ``node`` that a document with this sketch goes to."""
    def child(n: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(n)), F.lit(SKETCH)).cast("int")
        return F.xxhash64(node, place, F.get(values, place))

    more = F.pmod(F.xxhash64(node), F.lit(1000)) < round(1000 * (1 / threshold - 1))
    return F.when(more, F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1)))


def _leaves(sets: DataFrame, trees: range, threshold: float, labels: DataFrame | None) -> DataFrame:
    """Columns node, id and component: documents to compare with each other, about LEAF at most in a node."""
    named = sets.withColumn("component", F.col("id")) if labels is None else sets.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    at = named.select("id", "component", "sketch", F.explode(F.array(*[F.lit(t) for t in trees])).alias("tree"))
    at = at.select("id", "component", "sketch", F.xxhash64("tree").alias("node"))
    leaves, crowded = [], []
    member = F.xxhash64("id").cast("decimal(38,0)")
    levels = LEVELS[labels is not None]
    last = levels[-1]
    for before, level in zip((0, *levels), levels):
        for _ in range(level - before):
            at = at.select("id", "component", "sketch", F.explode(_children(F.col("node"), F.col("sketch"), threshold)).alias("node"))
        at = at.select("id", "component", "node")
        if labels is None:
            groups = at.select("node", "component", F.lit(1).alias("n"), member.alias("members"))
        else:
            groups = at.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum(member).alias("members"))
        sizes = groups.groupBy("node").agg(
            F.sum("n").alias("n"), F.sum("members").alias("members"), F.max_by("component", "n").alias("home"),
            F.max("n").alias("n_home")).where("n_home < n")
        # Trees often find the same few documents together; one node of equal members is enough.
        sizes = sizes.groupBy("n", "members").agg(F.min(F.struct("node", "home", "n_home")).alias("one"))
        at = stored(at.join(sizes.select("n", "one.*"), "node"))
        leaves.append(at.where(F.col("n") <= LEAF).select("node", "id", "component"))
        large = at.where(F.col("n") > LEAF)
        if labels is not None:
            settled = (F.col("n") - F.col("n_home") <= LEAF // 2) | F.lit(level == last)
            crowded.append(large.where(settled))
            large = large.where(~settled)
        if large.isEmpty():
            break
        if level < last:
            # A document's sketch is fetched once for all its nodes, and kept, as the next level reads it twice.
            held = large.groupBy("id", "component").agg(F.collect_list("node").alias("nodes"))
            at = stored(held.join(sets.select("id", "sketch"), "id")).select(
                "id", "component", "sketch", F.explode("nodes").alias("node"))
    leaves.append(_mixed(large) if labels is None else _outsiders(_pooled(reduce(DataFrame.union, crowded)), sets))
    return reduce(DataFrame.union, leaves)


def _mixed(large: DataFrame) -> DataFrame:
    """Each document of a large node in two random small ones. That joins most of a large group of
    copies at a cost that grows with the group, not with its pairs; later trees find the rest."""
    place = F.explode(F.array(F.lit(0), F.lit(1))).alias("place")
    block = F.pmod(F.xxhash64("id", "place"), F.ceil(F.col("n") / LEAF))
    return large.select("*", place).select(F.xxhash64("node", "place", block).alias("node"), "id", "component")


def _rows_to_compare(n: Column, n_home: Column) -> Column:
    """About how many rows ``_outsiders`` makes of a node."""
    inside, outside = F.ceil(n_home / (2 * LEAF)), F.ceil((n - n_home) / (2 * LEAF))
    return n_home * outside + (n - n_home) * (inside + outside)


def _pooled(large: DataFrame) -> DataFrame:
    """Large nodes, with those of the same largest component made one where that leaves less to compare.

    Many trees bring the same documents together with a large group. In one node they meet it once, and
    whoever shared a node before still does. Groups spread over nodes with little in common stay apart.
    """
    cost = _rows_to_compare(F.col("n"), F.col("n_home"))
    apart = large.groupBy("home", "node").agg(F.first("n").alias("n"), F.first("n_home").alias("n_home")).groupBy(
        "home").agg(F.sum(cost).alias("apart"))
    members = stored(large.select("home", "id", "component").distinct())
    counts = members.groupBy("home").agg(F.count("*").alias("n"), F.count_if(F.col("component") == F.col("home")).alias("n_home"))
    pools = stored(counts.join(apart, "home").where(cost < F.col("apart")).drop("apart"))
    if pools.count() <= SMALL_ROWS:
        pools = F.broadcast(pools)
    columns = "node", "id", "component", "home", "n", "n_home"
    return large.join(pools.select("home"), "home", "left_anti").select(*columns).union(
        members.join(pools, "home").withColumn("node", F.xxhash64("home", F.lit("pool"))).select(*columns))


def _outsiders(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes of two blocks in which every document outside the largest component of a large node meets every
    other document of it. Within the largest component all are connected already.

    A document is copied once for each block that it meets, so blocks are as large as a task can well hold:
    twice LEAF documents, fewer if they are long.
    """
    at_home = F.col("component") == F.col("home")
    sized = stored(large.join(sets.select("id", (1 + F.col("n_shingles") / LONG).alias("size")), "id").withColumn("at_home", at_home))
    blocks = sized.groupBy("node").agg(*[
        F.ceil(F.coalesce(F.sum(F.when(part, F.col("size"))), F.lit(0)) / (2 * LEAF)).cast("int").alias(name)
        for name, part in (("inside", F.col("at_home")), ("outside", ~F.col("at_home")))])
    draw = F.xxhash64("id")
    own = F.when(F.col("at_home"), F.pmod(draw, "inside")).otherwise(F.col("inside") + F.pmod(draw, "outside")).cast("int")
    others = F.sequence(F.when(F.col("at_home"), F.col("inside")).otherwise(0), F.col("inside") + F.col("outside") - 1)
    pairs = sized.join(blocks, "node").select("node", "id", "component", own.alias("own"), F.explode(others).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                        "id", "component")


def link_leaf(ids: np.ndarray, known: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Compare the documents of a leaf exhaustively; return links that connect their known components.

    Documents that are connected already need no comparison, nor do sets whose sizes rule a link out.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    first: dict[int, int] = {}
    group = [first.setdefault(c, i) for i, c in enumerate(known.tolist())]

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    found = []
    for n, i in enumerate(order):
        for j in order[n + 1:]:
            if 100 * len(sets[i]) < percent * len(sets[j]):
                break
            a, b = top(i), top(j)
            if a == b:
                continue
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            both = int(np.count_nonzero(merged[1:] == merged[:-1]))
            if 100 * both >= percent * (len(merged) - both):
                group[a] = b
                found.append((int(ids[i]), int(ids[j])))
    return found


def _compare(leaves: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links between the documents of each leaf."""
    if leaves.count() <= SMALL_ROWS:
        leaves = F.broadcast(leaves)
    rows = texts.join(leaves, "id").select("node", "id", "component", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in sorted_groups(batches, "node"):
            texts = pa.concat_arrays(leaf.column("text").chunks)
            links = link_leaf(leaf.column("id").to_numpy(), leaf.column("component").to_numpy(),
                              list(shingle_sets(texts, width)), percent)
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                              pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a bigint, b bigint")


def remove_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                           percent: int = 80) -> DataFrame:
    """``df`` with one document of each group of near duplicates, the one with the smallest key.

    All columns stay. Of rows that repeat a key one stays. Rows without a key are compared like all others
    and give way to those with one; rows without a text are no duplicates of other keys.
    """
    counts = df.groupBy(key).count()
    if not counts.where((F.col("count") > 1) | F.col(key).isNull()).isEmpty():
        # Row numbers in the order of the keys stand in for them; the hash spreads rows without a key.
        order = F.asc_nulls_last(key), F.xxhash64(text)
        rows = stored(df.orderBy(*order).withColumn("__row", F.monotonically_increasing_id()))
        first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("__row").alias("first"), F.count("*").alias("n"))
        again = rows.select(key, "__row").join(first.where("n > 1"), key).where("__row > first").select("__row")
        single = stored(rows.join(again, "__row", "left_anti"))
        return remove_near_duplicates(single, "__row", text, width, percent).drop("__row")
    dropped = stored(near_duplicates(df, key, text, width, percent).where("not kept").select(key))
    return df.join(dropped, key, "left_anti")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have 100 * intersection >= percent * union.

    Columns: ``key`` (an integer), n_shingles, component_id (the smallest key reachable by links,
    itself included) and kept (true for that smallest one). Words lie between space characters, A-Z
    count as a-z. With fewer than ``width`` words the whole text is one shingle. Null, empty and blank
    texts have no shingles and link with nothing, nor do rows without a key. One row is returned for every row of ``df``; rows
    that repeat a key are copies of one document. An empty table gives no rows; other columns are not read.
    """
    documents = stored(describe(df, key, text, width).withColumn("set_id", F.when(F.col("id").isNotNull(), F.col("set_id"))))
    sets = stored(documents.where("set_id is not null").groupBy("set_id")
                       .agg(F.min(F.struct("id", "sketch", "n_shingles")).alias("one")).select("set_id", "one.*"))
    texts = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("text is not null")
    labels, first = None, 0
    for n in TREES:
        leaves = stored(_leaves(sets, range(first, first + n), percent / 100, labels))
        new = stored(_compare(leaves, texts, width, percent))
        links = new if labels is None else new.union(labels)   # a component is a star of links already
        labels, first = stored(components(links)), first + n
    named = stored(sets.select("set_id", "id").join(labels, "id", "left")
                        .select("set_id", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return documents.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
