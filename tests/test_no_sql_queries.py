"""Registered jobs without reference SQL, checked against brute force or their defining laws."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from gridcast.plans import features as feature_jobs
from gridcast.plans import reports as report_jobs
from gridcast.plans import storage as storage_jobs
from gridcast.plans import verification as verification_jobs
from gridcast.sources.tables import read_table


def test_store_metrics_report_equals_period_metrics(spark, small_dir):
    report = storage_jobs.store_metrics(spark, small_dir).collect()
    assert len(report) == 1 and report[0]["eval_type"] == "static"
    parsed = json.loads(report[0]["metrics"])
    rows = {r["horizon_hours"]: r for r in verification_jobs.period_metrics(spark, small_dir).collect()}
    assert parsed["total_samples"] == rows[None]["sample_count"]
    assert parsed["overall_rmse"] == pytest.approx(rows[None]["rmse"])
    assert {int(k) for k in parsed["by_horizon"]} == {h for h in rows if h is not None}
    for k, v in parsed["by_horizon"].items():
        assert v["sample_count"] == rows[int(k)]["sample_count"]
        assert v["mae"] == pytest.approx(rows[int(k)]["mae"])


def test_log_runs_brute_force(spark, small_dir):
    f = read_table(spark, small_dir, "forecasts").collect()
    per_run = defaultdict(list)
    for r in f:
        per_run[r["run_timestamp"]].append(r)
    got = {r["run_timestamp"]: r for r in storage_jobs.log_runs(spark, small_dir).collect()}
    assert set(got) == set(per_run)
    for run, rows in per_run.items():
        base = min(r["forecast_time"] for r in rows) - timedelta(hours=min(r["horizon_hours"] for r in rows))
        assert got[run]["records_generated"] == len(rows)
        assert got[run]["noaa_data_timestamp"] == base
        assert got[run]["status"] == "success" and got[run]["error_message"] is None
        assert got[run]["duration_seconds"] >= 0


def test_sample_node_series_rows_are_the_nodes_rows(spark, small_dir):
    got = report_jobs.sample_node_series(spark, small_dir).collect()
    nodes = {r["node_id"]: (r["lat"], r["lon"]) for r in read_table(spark, small_dir, "grid_nodes").collect()}
    f = read_table(spark, small_dir, "forecasts")
    last = f.agg(F.max("run_timestamp")).first()[0]
    chosen = {r["node_id"] for r in got}
    assert 0 < len(chosen) <= 5
    want = sorted((n, r["forecast_time"], r["horizon_hours"], r["predicted_temp"])
                  for r in f.filter(F.col("run_timestamp") == last).collect()
                  for n in chosen if nodes[n] == (r["lat"], r["lon"]))
    assert sorted((r["node_id"], r["forecast_time"], r["horizon_hours"], r["predicted_temp"]) for r in got) == want


def test_backtest_totals_count_the_report(spark, small_dir):
    report = feature_jobs.backtest_report(spark, small_dir).collect()
    want = defaultdict(int)
    for r in report:
        want[(r["status"], r["reason"])] += 1
    got = {(r["status"], r["reason"]): r["runs"] for r in feature_jobs.backtest_totals(spark, small_dir).collect()}
    assert got == dict(want)
