"""The reusable observation cache: Parquet partitioned by UTC day, rows sorted by time.

A build reads only the hours of the requested range that the cache does not hold yet, appends
them as a new committed part, and returns the range from the cache, so repeated or overlapping
builds reuse earlier work, a rerun writes nothing, and a build that dies leaves no partial hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expr import nan_to_null, ts_lit
from gridcast.schemas import FEATURES, OBSERVATIONS
from gridcast.sources.parts import append_part, committed_parts, read_parts

CACHE_COLUMNS = [f.name for f in OBSERVATIONS.fields]
CACHE_SCHEMA = T.StructType(list(OBSERVATIONS.fields) + [T.StructField("day", T.DateType())])


def read_cache(spark: SparkSession, cache_path: str, start=None, end=None) -> DataFrame:
    """Cached rows in ``[start, end]``; the day partition and time filters prune the scan."""
    df = read_parts(spark, cache_path, CACHE_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], CACHE_SCHEMA)
    if start is not None:
        df = df.filter((F.col("day") >= F.to_date(ts_lit(start))) & (F.col("ts") >= ts_lit(start)))
    if end is not None:
        df = df.filter((F.col("day") <= F.to_date(ts_lit(end))) & (F.col("ts") <= ts_lit(end)))
    return df.select(*CACHE_COLUMNS)


def normalise_observations(obs: DataFrame) -> DataFrame:
    """NaN to NULL in every measured column and one hour-aligned time column (``time = ts``)."""
    return obs.select("ts", F.col("ts").alias("time"), "lat", "lon", *[nan_to_null(f).alias(f) for f in FEATURES])


def observation_cache(spark: SparkSession, obs: DataFrame, cache_path: str, start, end,
                      partitions: int | None = None) -> DataFrame:
    """Bring the cache up to date for ``[start, end]`` and return that range from it."""
    wanted = obs.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(end)))
    if committed_parts(spark, cache_path):
        held = read_cache(spark, cache_path, start, end).select("ts").distinct()
        # Times alone tell what is missing; the rows are then read between the first and last of those.
        first, last = (wanted.select("ts").distinct().join(held, on="ts", how="left_anti")
                       .agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first())
        if first is None:
            return read_cache(spark, cache_path, start, end)
        wanted = wanted.filter(F.col("ts").between(ts_lit(first), ts_lit(last))).join(held, on="ts", how="left_anti")
    fresh = normalise_observations(wanted).withColumn("day", F.to_date("ts"))
    if not fresh.isEmpty():
        n = partitions or spark.sparkContext.defaultParallelism
        append_part(fresh.repartitionByRange(n, "ts").sortWithinPartitions("day", "ts"), cache_path, ["day"], "zstd")
    return read_cache(spark, cache_path, start, end)
