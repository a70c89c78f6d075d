"""Loading, purging and reporting jobs against the stored tables of a ``Warehouse``.

Every job returns its summary DataFrame. Where a job both reports and writes, the summary is
checkpointed (to ``spark.checkpoint.dir``) before the write, so it describes the state the job
saw and is not recomputed against the changed table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expr import hours, nan_to_null, ts_lit
from gridcast.operators.features import truth_from_observations
from gridcast.operators.matching import FORECAST_COLS, runs_between
from gridcast.operators.metrics import period_metrics
from gridcast.operators.reports import missing_truth_times
from gridcast.session import checkpoint_root
from gridcast.sources.store import Warehouse

TRUTH_KEY = ["timestamp", "lat", "lon"]


def _frozen(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_predictions(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """Append loaded runs that are not stored yet; a run already stored is skipped whole.

    ``loaded`` has the forecast columns; rows with a NULL value are not stored.
    """
    rows = loaded.filter(F.col("predicted_temp").isNotNull()).select(*FORECAST_COLS)
    per_run = rows.groupBy("run_timestamp").agg(F.count("*").alias("_n"))
    existing = wh.read("forecasts").select("run_timestamp").join(per_run.select("run_timestamp"), "run_timestamp",
                                                                 "left_semi").distinct().withColumn("_have", F.lit(True))
    summary = per_run.join(existing, "run_timestamp", "left").select(
        "run_timestamp",
        F.when(F.col("_have"), F.lit("skipped")).otherwise(F.lit("stored")).alias("status"),
        F.when(F.col("_have"), F.lit(0)).otherwise(F.col("_n")).cast("long").alias("rows_stored"))
    summary = _frozen(summary)
    new_rows = rows.join(summary.filter(F.col("status") == "stored").select("run_timestamp"), "run_timestamp", "left_semi")
    wh.append("forecasts", new_rows, sort_by=["run_timestamp", "horizon_hours"])
    return summary


def store_ground_truth(wh: Warehouse, obs: DataFrame, start, end) -> DataFrame:
    """Append truth for ``[start, end]`` whose ``(timestamp, lat, lon)`` is not stored yet."""
    obs = obs.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(end)))
    new = truth_from_observations(obs)
    stored_keys = wh.read("observed_temps").filter(
        (F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") <= ts_lit(end))).select(*TRUTH_KEY).distinct()
    fresh = _frozen(new.join(stored_keys, on=TRUTH_KEY, how="left_anti"))
    wh.append("observed_temps", fresh, sort_by=["timestamp"])
    return fresh


def report_json(metric_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fold period metric rows into one JSON report (per ``keys`` group when given).

    A report without matched pairs holds zeros and an empty ``by_horizon`` map.
    """
    keys = keys or []
    overall = F.col("horizon_hours").isNull()
    entry = F.struct(F.col("horizon_hours").cast("string").alias("k"),
                     F.struct("rmse", "mae", "sample_count").alias("v"))
    aggs = [
        F.max(F.when(overall, F.col("rmse"))).alias("overall_rmse"),
        F.max(F.when(overall, F.col("mae"))).alias("overall_mae"),
        F.max(F.when(overall, F.col("sample_count"))).alias("total_samples"),
        F.filter(F.collect_list(F.when(~overall, entry)), lambda e: e.isNotNull()).alias("_entries"),
    ]
    folded = metric_rows.groupBy(*keys).agg(*aggs) if keys else metric_rows.agg(*aggs)
    return folded.select(*keys, F.to_json(F.struct(
        F.coalesce("overall_rmse", F.lit(0.0)).alias("overall_rmse"),
        F.coalesce("overall_mae", F.lit(0.0)).alias("overall_mae"),
        F.coalesce("total_samples", F.lit(0)).cast("long").alias("total_samples"),
        F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["k"], e["v"]))).alias("by_horizon"),
    )).alias("metrics"))


def store_metrics(wh: Warehouse, start, end, evaluation_date, eval_type: str) -> DataFrame:
    """Compute period metrics and append them as one JSON report."""
    rows = period_metrics(wh.read("forecasts"), wh.read("observed_temps"), start, end)
    report = _frozen(report_json(rows).select(ts_lit(evaluation_date).alias("evaluation_date"),
                                              F.lit(eval_type).alias("eval_type"), "metrics"))
    wh.append("eval_reports", report)
    return report


def evaluate_and_store(wh: Warehouse, start, end, evaluation_date, eval_type: str) -> DataFrame:
    """Period metrics for ``[start, end]``; a report is appended only when there were samples."""
    rows = _frozen(period_metrics(wh.read("forecasts"), wh.read("observed_temps"), start, end))
    has_samples = rows.filter(F.col("horizon_hours").isNull() & (F.col("sample_count") > 0)).limit(1).count() > 0
    if has_samples:
        report = report_json(rows).select(ts_lit(evaluation_date).alias("evaluation_date"),
                                          F.lit(eval_type).alias("eval_type"), "metrics")
        wh.append("eval_reports", report)
    return rows


def static_evaluation(wh: Warehouse, start, end, evaluation_date) -> DataFrame:
    return evaluate_and_store(wh, start, end, evaluation_date, "static")


def dynamic_evaluation(wh: Warehouse, as_of, window_days: int = 30) -> DataFrame:
    start = ts_lit(as_of) - F.make_dt_interval(F.lit(window_days))
    return evaluate_and_store(wh, start, as_of, as_of, "dynamic")


def log_runs(wh: Warehouse, start, end) -> DataFrame:
    """One success entry per stored run in ``[start, end]`` with its row count and data hour."""
    began = time.monotonic()
    runs = runs_between(wh.read("forecasts"), start, end).groupBy("run_timestamp").agg(
        F.count("*").alias("records_generated"),
        (F.min("forecast_time") - hours(F.min("horizon_hours").cast("int"))).alias("noaa_data_timestamp"))
    runs = _frozen(runs)
    elapsed = time.monotonic() - began
    entries = runs.select("run_timestamp", F.lit("success").alias("status"),
                          F.lit(float(elapsed)).alias("duration_seconds"),
                          F.col("records_generated").cast("long").alias("records_generated"),
                          "noaa_data_timestamp", F.lit(None).cast("string").alias("error_message"))
    entries = _frozen(entries)
    wh.append("forecast_runs", entries)
    return entries


def purge_preview(forecasts: DataFrame, truth: DataFrame, start, end, truth_extra_hours: int = 48) -> DataFrame:
    """Rows a purge of ``[start, end]`` would remove: forecasts by run time, truth to ``end + 48 h``."""
    f = runs_between(forecasts, start, end).agg(F.count("*").alias("predictions"))
    t = truth.filter((F.col("timestamp") >= ts_lit(start))
                     & (F.col("timestamp") <= ts_lit(end) + hours(truth_extra_hours))).agg(
        F.count("*").alias("ground_truth"))
    tagged = (f.select(F.col("predictions").alias("p"), F.lit(0).cast("long").alias("g"))
              .unionByName(t.select(F.lit(0).cast("long").alias("p"), F.col("ground_truth").alias("g"))))
    return tagged.agg(F.sum("p").cast("long").alias("predictions"), F.sum("g").cast("long").alias("ground_truth"))


def purge_range(wh: Warehouse, start, end, predictions_only: bool = False, truth_extra_hours: int = 48) -> DataFrame:
    """Delete forecasts run in ``[start, end]`` and (unless ``predictions_only``) truth up to
    ``end + 48 h``; report deleted and remaining rows per table."""
    spark = wh.spark
    conds = {
        "forecasts": (F.col("run_timestamp") >= ts_lit(start)) & (F.col("run_timestamp") <= ts_lit(end)),
        "observed_temps": ((F.col("timestamp") >= ts_lit(start))
                           & (F.col("timestamp") <= ts_lit(end) + hours(truth_extra_hours))),
    }
    out = []
    for name, cond in conds.items():
        before = wh.read(name).agg(F.count("*").alias("n"), F.count_if(F.coalesce(cond, F.lit(False))).alias("d")).first()
        deleted = 0
        if before["d"] and not (predictions_only and name == "observed_temps"):
            wh.rewrite_without(name, cond)
            deleted = before["d"]
        out.append((name, int(deleted), int(before["n"] - deleted)))
    return spark.createDataFrame(out, "table_name string, deleted bigint, remaining bigint")


def compact_store(wh: Warehouse) -> DataFrame:
    """Write the stored forecasts and ground truth anew with one row for each key; report rows per UTC day.

    Of rows with the same key the one loaded last that has a value stays, or one without a value if none has.
    NaN is no value. n_revised counts the keys that had several different values. A table takes its new
    form only once that is written whole, so a job that stops midway loses nothing; the next one starts anew.
    """
    reports = []
    for name, value in (("forecasts", "predicted_temp"), ("observed_temps", "actual_temp")):
        table = wh.table(name)
        key = [c for c in table.schema.names if c != value]
        rows = table.read_in_order().withColumn(value, nan_to_null(value))
        when_loaded = F.when(F.col(value).isNotNull(), F.col("loaded"))
        kept = _frozen(rows.groupBy(*key).agg(
            F.max_by(value, when_loaded).alias(value), F.count("*").alias("n"), (F.min(value) < F.max(value)).alias("revised")))
        reports.append(_frozen(kept.groupBy(F.lit(name).alias("table_name"), F.to_date(table.day_column).alias("day")).agg(
            F.sum("n").alias("rows_before"), F.count("*").alias("rows_after"),
            F.count_if("revised").alias("n_revised"), F.avg(value).alias("mean_value"))))
        wh.rewrite(name, kept)
    return reports[0].union(reports[1])


def backfill_truth(wh: Warehouse, obs: DataFrame, as_of, lookback_hours: int = 72, max_times: int | None = 24,
                   dry_run: bool = False) -> DataFrame:
    """Load truth for the newest forecast times that still lack it; report each time's outcome."""
    times = missing_truth_times(wh.read("forecasts"), wh.read("observed_temps"), as_of, lookback_hours)
    if max_times is not None:
        times = times.orderBy(F.col("forecast_time").desc()).limit(max_times)
    times = _frozen(times)
    if dry_run:
        return times.select("forecast_time", F.lit(0).cast("long").alias("rows_stored"),
                            F.lit("planned").alias("status"))
    recent = obs.filter((F.col("ts") >= ts_lit(as_of) - hours(lookback_hours)) & (F.col("ts") <= ts_lit(as_of)))
    wanted = recent.join(times.select(F.col("forecast_time").alias("ts")), on="ts", how="left_semi")
    rows = _frozen(truth_from_observations(wanted))
    counts = rows.groupBy(F.col("timestamp").alias("forecast_time")).agg(F.count("*").alias("_n"))
    summary = _frozen(times.join(counts, "forecast_time", "left").select(
        "forecast_time", F.coalesce("_n", F.lit(0)).cast("long").alias("rows_stored"),
        F.when(F.coalesce("_n", F.lit(0)) > 0, F.lit("stored")).otherwise(F.lit("unavailable")).alias("status")))
    wh.append("observed_temps", rows, sort_by=["timestamp"])
    return summary
