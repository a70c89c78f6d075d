"""Collect ground truth for forecast times from the observation stream.

A row is dropped as too late when its hour is more than ``lateness`` below the newest hour of rows that
arrived before it. Kept rows at forecast times become truth rows and are appended to the stored ground
truth; for each ``(timestamp, lat, lon)`` only the first arriving row is kept, across restarts too, since
positions that are stored already are left out.

Per batch the driver sees only the distinct hours and their first arrival; from those it finds, for each
hour, the arrival after which its rows are too late, and rows are filtered by an equi-join on the hour.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expr import celsius
from gridcast.session import materialize
from gridcast.sources.store import Warehouse
from gridcast.streaming.common import (arrival_hours, batch_name, file_stream, hour_table, load_state, run_stream,
                                       save_state)

NEWEST = T.StructType([T.StructField("ts", T.TimestampType())])
MICROS_PER_HOUR = 3_600_000_000


def late_cutoffs(hours: list[tuple[int, int]], newest_before: int | None, lateness: int) -> list[tuple[int, int | None]]:
    """For each hour ``(hour, first arrival)`` of a batch: the first arrival after which its rows are
    too late (``None`` if never, ``-1`` if already too late before the batch)."""
    order = sorted(hours)
    times = [t for t, _ in order]
    earliest: list[int | None] = [None]   # first arrival among the hours from each position on
    for _, first in reversed(order):
        earliest.append(first if earliest[-1] is None else min(first, earliest[-1]))
    earliest.reverse()
    return [(t, -1 if newest_before is not None and newest_before > t + lateness
             else earliest[bisect.bisect_right(times, t + lateness)]) for t in times]


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int, forecast_times: DataFrame, out: str,
                  lateness: int, order_col: str = "arrival") -> None:
    spark = wh.spark
    state = load_state(spark, out, NEWEST, before=batch_id)
    newest = state.agg(F.unix_micros(F.max("ts"))).first()[0]
    hours = arrival_hours(batch, order_col)
    if hours:
        cut = hour_table(spark, late_cutoffs(hours, newest, lateness), "cutoff bigint")
        on_time = batch.join(F.broadcast(cut), on="ts").filter(  # a row for each hour of the batch
            F.col("cutoff").isNull() | (F.col(order_col) <= F.col("cutoff")))
        wanted = on_time.join(forecast_times.select(F.col("forecast_time").alias("ts")).distinct(), on="ts", how="left_semi")
        first = wanted.groupBy("ts", "lat", "lon").agg(F.min_by(F.col("t2m"), F.col(order_col)).alias("t2m"))
        days = [r["day"] for r in cut.select(F.to_date("ts").alias("day")).distinct().collect()]
        stored = wh.read("observed_temps", days).select(F.col("timestamp").alias("ts"), "lat", "lon")
        fresh = first.join(stored, on=["ts", "lat", "lon"], how="left_anti").select(
            F.col("ts").alias("timestamp"), "lat", "lon", celsius("t2m").alias("actual_temp"))
        wh.append("observed_temps", fresh, sort_by=["timestamp"], once=batch_name(out, batch_id))
    latest = max([hour for hour, _ in hours] + [newest] * (newest is not None), default=None)
    save_state(hour_table(spark, [(latest, 0)], "unused int").select("ts"), out, batch_id)


def stream_truth(wh: Warehouse, source: str, schema: T.StructType, forecasts: DataFrame, out: str,
                 lateness_hours: int = 72, order_col: str = "arrival", files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what has arrived and return the warehouse's ground truth."""
    times = materialize(forecasts.select("forecast_time").distinct())
    stream = file_stream(wh.spark, source, schema, files_per_batch)
    run_stream(stream, lambda df, bid: process_batch(wh, df, bid, times, f"{out}/newest", lateness_hours * MICROS_PER_HOUR,
                                                     order_col), f"{out}/_checkpoint")
    return wh.read("observed_temps")
