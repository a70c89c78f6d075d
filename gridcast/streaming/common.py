"""Shared pieces of the stream jobs.

Every stream job processes micro-batches with ``foreachBatch``. What a batch adds to a table is appended
under the batch's name, so a batch that is replayed after a failure adds nothing twice. Small state, such
as the hours seen so far, is written whole after each batch; a batch reads the state that the one before
it left. Rows carry an arrival number; results depend on the order of arrival only, not on how rows are
batched.

Hours travel through the driver as microseconds since 1970, since local time is ambiguous when clocks
go back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.parts import append_part, committed_parts, read_parts


def batch_name(out: str, batch_id: int) -> str:
    """A name for what one batch of the stream with state folder ``out`` appends to a shared table."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, out).hex[:12]}-{batch_id}"


def save_state(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store a stream's state after a batch."""
    append_part(df.coalesce(1), folder, once=f"{batch_id:012d}")


def load_state(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest state, or the newest that a batch before ``before`` left; empty at the start."""
    held = [p for p in committed_parts(spark, folder)
            if before is None or int(p.rsplit("part=", 1)[1].split(".")[0]) < before]
    return spark.read.schema(schema).parquet(held[-1]) if held else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, folder: str, batch_id: int, day_of: str | None = None) -> None:
    """Append one batch's rows to ``folder``, partitioned by the UTC day of ``day_of`` if given, so that
    later batches read back only the days they touch."""
    day = [] if day_of is None else ["day"]
    rows = df if day_of is None else df.withColumn("day", F.to_date(day_of))
    append_part(rows.withColumn("batch", F.lit(batch_id).cast("long")), folder, ["batch", *day], once=str(batch_id))


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None,
                 days: list | None = None) -> DataFrame:
    """Rows written by earlier batches (``batch < before`` when given), with a ``batch`` column.

    ``days`` (for day-partitioned outputs) limits the read to those day folders.
    """
    extra = [T.StructField("batch", T.LongType())]
    if days is not None:
        extra.append(T.StructField("day", T.DateType()))
    full = T.StructType(list(schema.fields) + extra)
    df = read_parts(spark, folder, full)
    if df is None:
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    if days is not None:
        df = df.filter(F.col("day").isin(days)).drop("day")
    return df


def arrival_hours(batch: DataFrame, order_col: str) -> list[tuple[int, int]]:
    """``(hour, first arrival)`` of each distinct hour of a batch, in the order of arrival."""
    rows = batch.groupBy(F.unix_micros("ts").alias("us")).agg(F.min(order_col).alias("first")).collect()
    return sorted(((r["us"], r["first"]) for r in rows if r["us"] is not None), key=lambda r: r[1])


def hour_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A small table with the hours (microseconds) in its first column, named ``ts``."""
    df = spark.createDataFrame(rows, f"us bigint, {columns}")
    return df.withColumn("us", F.timestamp_micros("us")).withColumnRenamed("us", "ts")


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (the same query resumes from its checkpoint)."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source``: all that are new in one batch, or the oldest ``files_per_batch``.

    Files that one job writes together are in no order among themselves, so they belong in one batch.
    """
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(source)
