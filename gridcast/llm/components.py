"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.stored import stored


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """``links`` with the lowest ``b`` of each ``a``. The minima are combined before the shuffle and
    stored, so the join may split the many links of one row."""
    lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")))
    return links.join(lowest, "a")


def _stars(edges: DataFrame) -> bool:
    """Whether every id hangs on one other at most, and on none that hangs on another itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs > 1 - holds").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked id: columns ``id`` and ``component``, its smallest id.

    ``links`` has integer columns ``a`` and ``b``; repeated links, links to itself and nulls don't
    matter. Ids that no link names are not in the result. Every step hangs the larger neighbours of a
    row on its lowest one, then its smaller neighbours, until each component is a star around its
    smallest id. The number of steps grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    while not _stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_lowest_neighbours(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = _lowest_neighbours(stored(large))
        edges = stored(small.select("a", F.col("low").alias("b"))
                            .union(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                            .distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
