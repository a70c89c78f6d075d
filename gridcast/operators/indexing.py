"""Distributed dense numbering in a sort order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: Sequence[str], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in ``order``.

    Rows are range-partitioned on the sort key and numbered inside each partition; each
    partition's offset is the running total of the (small) per-partition counts. This keeps
    the ranking parallel for very large inputs instead of sorting everything in one task.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    counts = local.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), on="_pid")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_pid", "_local", "_offset"))
