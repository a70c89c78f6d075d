"""Accept an hourly snapshot only when it is newer than every snapshot accepted before.

Rules, in arrival order: an hour is accepted at its first row if its time is above the high-water mark
(the newest accepted hour), which then moves to it; a row of an accepted hour counts while no newer hour
has been accepted. Hours refused at their first row are logged as ``skipped`` runs. The hours seen so far
are kept after each batch, so a restarted stream continues from them.

Per batch only the distinct hours (with their first arrival) reach the driver to advance the mark; rows
are counted by an equi-join on the hour against that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.schemas import RUN_LOG
from gridcast.session import materialize
from gridcast.sources.store import Warehouse
from gridcast.streaming.common import (arrival_hours, batch_name, file_stream, hour_table, load_state, run_stream,
                                       save_state)

HOURS = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("accepted", T.BooleanType()),
                      T.StructField("n_rows", T.LongType())])


def advance_mark(hours: list[tuple[int, int]], mark: int | None) -> list[tuple[int, int]]:
    """The hours of a batch that are newer than the mark when they first arrive, with that arrival.

    ``hours`` are ``(hour, first arrival)`` in the order of arrival; each accepted hour becomes the mark.
    """
    accepted = []
    for hour, first in hours:
        if mark is None or hour > mark:
            accepted.append((hour, first))
            mark = hour
    return accepted


def skipped_log(hours: DataFrame) -> DataFrame:
    """Run-log entries for hours (column ``ts``) that were not accepted."""
    return hours.select(
        F.col("ts").alias("run_timestamp"), F.lit("skipped").alias("status"), F.lit(0.0).alias("duration_seconds"),
        F.lit(0).cast("long").alias("records_generated"), F.col("ts").alias("noaa_data_timestamp"),
        F.lit(None).cast("string").alias("error_message")).select(*[f.name for f in RUN_LOG.fields])


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int, out: str, order_col: str = "arrival") -> None:
    spark = wh.spark
    state = load_state(spark, out, HOURS, before=batch_id)
    mark = state.filter("accepted").agg(F.unix_micros(F.max("ts"))).first()[0]
    hours = arrival_hours(batch, order_col)
    accepted = advance_mark(hours, mark)
    # While an hour is the mark, from its own first row to that of the next accepted one, its rows count.
    starts = [(mark, None)] * (mark is not None) + accepted
    counting = hour_table(spark, [(hour, lo, hi) for (hour, lo), (_, hi) in zip(starts, [*accepted[mark is None:], (0, None)])],
                          "lo bigint, hi bigint")
    counted = (batch.join(F.broadcast(counting), on="ts")  # a row for each hour of the batch
               .filter(F.coalesce(F.col(order_col) >= F.col("lo"), F.lit(True))
                       & F.coalesce(F.col(order_col) < F.col("hi"), F.lit(True)))
               .groupBy("ts").agg(F.lit(True).alias("accepted"), F.count("*").alias("n_rows")))
    seen = hour_table(spark, [(hour, False, 0) for hour, _ in hours], "accepted boolean, n_rows bigint")
    skipped = (seen.join(state, on="ts", how="left_anti")
               .join(hour_table(spark, accepted, "first bigint"), on="ts", how="left_anti"))
    wh.append("forecast_runs", skipped_log(skipped), once=batch_name(out, batch_id))
    merged = state.unionByName(seen).unionByName(counted).groupBy("ts").agg(
        F.bool_or("accepted").alias("accepted"), F.sum("n_rows").alias("n_rows"))
    save_state(materialize(merged), out, batch_id)


def stream_new_snapshots(wh: Warehouse, source: str, schema: T.StructType, out: str, order_col: str = "arrival",
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what has arrived in ``source``; per hour whether it was accepted and its rows.

    Skipped hours are logged in the warehouse's run log.
    """
    stream = file_stream(wh.spark, source, schema, files_per_batch)
    run_stream(stream, lambda df, bid: process_batch(wh, df, bid, f"{out}/hours", order_col), f"{out}/_checkpoint")
    return load_state(wh.spark, f"{out}/hours", HOURS)
