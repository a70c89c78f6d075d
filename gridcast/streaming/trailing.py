"""Keep the daily trailing 30-day verification report current as forecasts and truth arrive.

Forecasts and truth arrive as one tagged stream. For each batch the new pairs are the new
forecasts matched with all truth so far plus the stored forecasts matched with the new truth,
so every pair is counted once whatever the arrival order. They are folded into partial sums
per run and horizon (small). The reports of every day whose window contains a touched run, and of
every day that the batch adds, are computed from all sums and take the place of the day's ``dynamic``
report in the stored evaluation reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.matching import match_grid
from gridcast.operators.metrics import partial_sums, trailing_from_run_sums
from gridcast.operators.storage import report_json
from gridcast.schemas import FORECASTS, GROUND_TRUTH
from gridcast.session import materialize
from gridcast.sources.store import Warehouse
from gridcast.streaming.common import batch_name, file_stream, read_batches, run_stream, write_batch

SUMS = T.StructType([T.StructField("run_timestamp", T.TimestampType()), T.StructField("horizon_hours", T.LongType()),
                     T.StructField("n", T.LongType()), T.StructField("sum_sq", T.DoubleType()),
                     T.StructField("sum_abs", T.DoubleType())])
BOUNDS = T.StructType([T.StructField("lo", T.TimestampType()), T.StructField("hi", T.TimestampType())])

# One stream carries both inputs: ``kind`` is 'forecast' or 'truth'; unused columns are NULL.
TAGGED = T.StructType([T.StructField("kind", T.StringType())]
                      + list(FORECASTS.fields)
                      + [T.StructField("timestamp", T.TimestampType()), T.StructField("actual_temp", T.DoubleType())])


def tag_forecasts(df: DataFrame) -> DataFrame:
    return df.select(F.lit("forecast").alias("kind"), *[F.col(f.name) for f in FORECASTS.fields],
                     F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("double").alias("actual_temp"))


def tag_truth(df: DataFrame) -> DataFrame:
    return df.select(F.lit("truth").alias("kind"), F.lit(None).cast("timestamp").alias("run_timestamp"),
                     F.lit(None).cast("timestamp").alias("forecast_time"), F.lit(None).cast("long").alias("horizon_hours"),
                     "lat", "lon", F.lit(None).cast("double").alias("predicted_temp"), "timestamp", "actual_temp")


def daily_as_of_for(bounds: DataFrame) -> DataFrame:
    """00:00 UTC of every day from the first run day to the day after the last run day."""
    b = bounds.agg(F.date_trunc("day", F.min("lo")).alias("lo"),
                   (F.date_trunc("day", F.max("hi")) + F.make_dt_interval(F.lit(1))).alias("hi"))
    return b.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(F.lit(1)))).alias("as_of"))


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int, out: str, window_days: int = 30) -> None:
    spark = wh.spark
    cols_f = [f.name for f in FORECASTS.fields]
    cols_t = [f.name for f in GROUND_TRUTH.fields]
    new_f = batch.filter(F.col("kind") == "forecast").select(*cols_f).checkpoint(eager=True)
    new_t = batch.filter(F.col("kind") == "truth").select(*cols_t).checkpoint(eager=True)
    truth_days = [r[0] for r in new_t.select(F.to_date("timestamp")).distinct().collect()]
    forecast_days = [r[0] for r in new_f.select(F.to_date("forecast_time")).distinct().collect()]
    old_f = read_batches(spark, f"{out}/forecasts", FORECASTS, before=batch_id, days=truth_days).drop("batch")
    old_t = read_batches(spark, f"{out}/truth", GROUND_TRUTH, before=batch_id, days=forecast_days).drop("batch")
    new_times = new_t.select(F.col("timestamp").alias("forecast_time")).distinct()
    old_f_hit = old_f.join(new_times, on="forecast_time", how="left_semi")
    pairs = match_grid(new_f, old_t.unionByName(new_t)).unionByName(match_grid(old_f_hit, new_t))
    delta = partial_sums(pairs, ["run_timestamp", "horizon_hours"]).select(
        "run_timestamp", "horizon_hours", F.col("n").cast("long"), "sum_sq", "sum_abs").checkpoint(eager=True)
    write_batch(new_f, f"{out}/forecasts", batch_id, day_of="forecast_time")
    write_batch(new_t, f"{out}/truth", batch_id, day_of="timestamp")
    write_batch(delta, f"{out}/sums", batch_id)
    write_batch(new_f.agg(F.min("run_timestamp").alias("lo"), F.max("run_timestamp").alias("hi")),
                f"{out}/bounds", batch_id)
    all_sums = read_batches(spark, f"{out}/sums", SUMS).drop("batch")
    bounds = read_batches(spark, f"{out}/bounds", BOUNDS)
    days = daily_as_of_for(bounds)
    added = days.join(daily_as_of_for(bounds.filter(F.col("batch") < batch_id)), on="as_of", how="left_anti")
    touched = touched_days(delta.select("run_timestamp").distinct(), days, window_days).union(added).distinct()
    rows = trailing_from_run_sums(all_sums, touched, window_days)
    reports = materialize(report_json(rows, ["as_of"]).select(
        F.col("as_of").alias("evaluation_date"), F.lit("dynamic").alias("eval_type"), "metrics"))
    dates = [r[0] for r in reports.select(F.unix_micros("evaluation_date")).collect()]  # one for each day
    stale = (F.col("eval_type") == "dynamic") & F.unix_micros("evaluation_date").isin(dates)
    wh.replace("eval_reports", stale, reports, once=batch_name(out, batch_id))


def touched_days(runs: DataFrame, days: DataFrame, window_days: int) -> DataFrame:
    """Evaluation days whose trailing window contains one of ``runs`` (an equi-join on the day)."""
    offered = (runs.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(window_days + 1))))
               .withColumn("_day", F.date_add(F.to_date("run_timestamp"), F.col("_k"))))
    cand = days.withColumn("_day", F.to_date("as_of")).join(offered, on="_day", how="inner").filter(
        (F.col("run_timestamp") <= F.col("as_of"))
        & (F.col("run_timestamp") >= F.col("as_of") - F.make_dt_interval(F.lit(window_days))))
    return cand.select("as_of").distinct()


def stream_trailing_metrics(wh: Warehouse, source: str, out: str, window_days: int = 30,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the tagged stream over what has arrived; return trailing metrics for every day so far."""
    stream = file_stream(wh.spark, source, TAGGED, files_per_batch)
    run_stream(stream, lambda df, bid: process_batch(wh, df, bid, out, window_days), f"{out}/_checkpoint")
    return trailing_result(wh.spark, out, window_days)


def trailing_result(spark: SparkSession, out: str, window_days: int = 30) -> DataFrame:
    sums = read_batches(spark, f"{out}/sums", SUMS).drop("batch")
    return trailing_from_run_sums(sums, daily_as_of_for(read_batches(spark, f"{out}/bounds", BOUNDS)), window_days)

