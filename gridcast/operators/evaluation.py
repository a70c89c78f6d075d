"""Making the trailing evaluation ready: forecasts, ground truth and metrics of the days before a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expr import hours, ts_lit
from gridcast.operators import windows
from gridcast.operators.metrics import period_metrics
from gridcast.operators.model import ModelWeights, forecast
from gridcast.operators.storage import store_ground_truth
from gridcast.schemas import HORIZONS, WINDOW_HOURS
from gridcast.session import materialize
from gridcast.sources.store import Warehouse


def populate_evaluation(wh: Warehouse, obs: DataFrame, nodes: DataFrame, edges: DataFrame, scaler_stats: DataFrame,
                        weights: ModelWeights, as_of, days: int = 30, interval_hours: int = 1) -> tuple[DataFrame, DataFrame]:
    """Score the runs of the ``days`` before ``as_of`` that are not stored yet, and load the truth they need.

    Returns the metrics of the period over the stored tables, and what was done: the number of runs by
    status, and the truth rows stored. Both appends leave out what is stored, so a job that stopped between
    them is completed by running it again, and a further run appends nothing.
    """
    end = ts_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    held = wh.read("forecasts").select(F.col("run_timestamp").alias("run_time")).distinct()
    due = materialize(windows.run_schedule(wh.spark, start, end, interval_hours).join(held, on="run_time", how="left_anti"))
    in_windows = (F.col("ts") > start - hours(WINDOW_HOURS)) & (F.col("ts") <= end)
    needed = obs.filter(in_windows)
    # The report compares each hour's grid with that of the first hour of all.
    first = obs.agg(F.unix_micros(F.min("ts"))).first()[0]
    checked = needed if first is None else obs.filter(in_windows | (F.col("ts") == ts_lit(first)))
    report = materialize(windows.backtest_report(checked, nodes, edges, due))
    rows = forecast(needed, nodes, edges, scaler_stats, weights, report.filter("status = 'success'").select("run_time"))
    wh.append("forecasts", rows, sort_by=["run_timestamp", "horizon_hours"])
    truth = store_ground_truth(wh, obs, start - hours(WINDOW_HOURS), end + hours(max(HORIZONS)))
    done = report.groupBy(F.concat(F.lit("runs: "), "status").alias("what")).agg(F.count("*").alias("n")).unionByName(
        truth.agg(F.lit("truth rows").alias("what"), F.count("*").alias("n")))
    return period_metrics(wh.read("forecasts"), wh.read("observed_temps"), start, end), materialize(done)
