"""Hourly snapshot files concatenated into one observation table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.schemas import OBSERVATIONS


def union_snapshots(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of all snapshot files, repeated rows kept; one multi-path scan.

    Raises when there is no row at all, since nothing downstream can run on an empty history.
    """
    if not paths:
        raise ValueError("no snapshot files given")
    df = spark.read.parquet(*paths).select(*[f.name for f in OBSERVATIONS.fields])
    if df.isEmpty():
        raise ValueError("the snapshot files hold no rows")
    return df
