"""Small hand-computed cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcast.operators import metrics, reports, storage
from gridcast.operators.matching import match_grid, match_nearest
from gridcast.sources.store import Warehouse

T0 = datetime(2024, 1, 10, 0, 0)
OBS_SCHEMA = "ts timestamp, time timestamp, lat double, lon double, t2m double, d2m double, u10 double, " \
             "v10 double, sp double, orog double"
F_SCHEMA = "run_timestamp timestamp, forecast_time timestamp, horizon_hours bigint, lat double, lon double, " \
           "predicted_temp double"
T_SCHEMA = "timestamp timestamp, lat double, lon double, actual_temp double"


def _path_graph(spark, values):
    """Nodes 0..n-1 on a line, edges between consecutive nodes, one hour of t2m in kelvin."""
    n = len(values)
    nodes = spark.createDataFrame([(i, 43.0, -80.0 + 0.03 * i) for i in range(n)], "node_id bigint, lat double, lon double")
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(n - 1)], "src bigint, dst bigint, weight double")
    obs = spark.createDataFrame(
        [(T0, None, 43.0, -80.0 + 0.03 * i, None if v is None else v + 273.15, 0.0, 0.0, 0.0, 0.0, 0.0)
         for i, v in enumerate(values)], OBS_SCHEMA)
    return obs, nodes, edges


def test_duplicate_truth_doubles_the_pair(spark):
    f = spark.createDataFrame([(T0, T0, 1, 43.0, -80.0, 1.0)], F_SCHEMA)
    t = spark.createDataFrame([(T0, 43.0, -80.0, 0.0), (T0, 43.0, -80.0, 0.0)], T_SCHEMA)
    row = metrics.error_metrics(match_grid(f, t)).first()
    assert row["sample_count"] == 2


def test_nearest_is_in_degrees(spark):
    f = spark.createDataFrame([(T0, T0, 1, 43.0, -80.0, 1.0)], F_SCHEMA)
    t = spark.createDataFrame([(T0, 43.04, -80.0, 5.0), (T0, 43.0, -80.05, 7.0)], T_SCHEMA)
    row = match_nearest(f, t).first()
    assert (row["truth_lat"], row["truth_lon"]) == (43.04, -80.0)


def test_overall_metrics_are_pooled(spark):
    f = spark.createDataFrame([(T0, T0, 1, 43.0, -80.0, 1.0), (T0, T0, 1, 43.1, -80.0, -1.0),
                               (T0, T0, 6, 43.2, -80.0, 3.0)], F_SCHEMA)
    t = spark.createDataFrame([(T0, 43.0, -80.0, 0.0), (T0, 43.1, -80.0, 0.0), (T0, 43.2, -80.0, 0.0)], T_SCHEMA)
    rows = {r["horizon_hours"]: r for r in metrics.period_metrics(f, t, None, None).collect()}
    assert rows[None]["rmse"] == pytest.approx(1.914854, abs=1e-6)
    assert rows[None]["mae"] == pytest.approx(1.666667, abs=1e-6)
    assert rows[None]["sample_count"] == 3


def test_empty_period_keeps_overall_row(spark):
    f = spark.createDataFrame([(T0, T0, 1, 43.0, -80.0, 1.0)], F_SCHEMA)
    t = spark.createDataFrame([(T0, 43.0, -80.0, 0.0)], T_SCHEMA)
    rows = metrics.period_metrics(f, t, "2030-01-01 00:00:00", "2030-02-01 00:00:00").collect()
    assert [(r["horizon_hours"], r["rmse"], r["mae"], r["sample_count"]) for r in rows] == [(None, None, None, 0)]


def test_period_end_is_inclusive_for_runs_only(spark):
    end = datetime(2024, 1, 31, 0, 0)
    ft = datetime(2024, 1, 31, 6, 0)
    f = spark.createDataFrame([(end, ft, 6, 43.0, -80.0, 1.0)], F_SCHEMA)
    t = spark.createDataFrame([(ft, 43.0, -80.0, 0.0)], T_SCHEMA)
    period = metrics.period_metrics(f, t, "2024-01-01 00:00:00", "2024-01-31 00:00:00").collect()
    monthly = metrics.monthly_metrics(f, t, "2024-01-01 00:00:00", "2024-01-31 00:00:00").collect()
    assert [r["sample_count"] for r in period if r["horizon_hours"] == 6] == [1]
    assert monthly == []


def test_value_breaks_example(spark):
    f = spark.createDataFrame([(T0, T0, 1, 43.0, -80.0, -7.3), (T0, T0, 1, 43.1, -80.0, 8.7)], F_SCHEMA)
    stops = [r["value"] for r in reports.value_breaks(f).orderBy("stop").collect()]
    assert stops == pytest.approx([-9.7 + 2.08 * i for i in range(11)], abs=1e-9)


def test_gap_window_is_half_open(spark):
    as_of = datetime(2024, 1, 20, 0, 0)
    early = datetime(2024, 1, 17, 0, 0)
    f = spark.createDataFrame([(early, early, 1, 43.0, -80.0, 1.0), (as_of, as_of, 1, 43.0, -80.0, 1.0)], F_SCHEMA)
    t = spark.createDataFrame([], T_SCHEMA)
    got = [r["forecast_time"] for r in reports.missing_truth_times(f, t, "2024-01-20 00:00:00", 72).collect()]
    assert got == [early]


def test_purge_reaches_48_hours_past_end(spark, tmp_path):
    end = datetime(2024, 1, 31, 0, 0)
    spark.createDataFrame([(end, end, 1, 43.0, -80.0, 1.0)], F_SCHEMA).write.parquet(str(tmp_path / "f"))
    spark.createDataFrame([(datetime(2024, 2, 2, 0, 0), 43.0, -80.0, 1.0), (datetime(2024, 2, 2, 1, 0), 43.0, -80.0, 1.0)],
                          T_SCHEMA).write.parquet(str(tmp_path / "t"))
    wh = Warehouse(spark, str(tmp_path / "wh"), {"forecasts": str(tmp_path / "f"), "observed_temps": str(tmp_path / "t")})
    out = {r["table_name"]: r for r in storage.purge_range(wh, "2024-01-30 00:00:00", "2024-01-31 00:00:00").collect()}
    assert (out["observed_temps"]["deleted"], out["observed_temps"]["remaining"]) == (1, 1)
    assert (out["forecasts"]["deleted"], out["forecasts"]["remaining"]) == (1, 0)
    left = wh.read("observed_temps").collect()
    assert [r["timestamp"] for r in left] == [datetime(2024, 2, 2, 1, 0)]


def test_purge_rewrites_only_touched_days(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    days = [datetime(2024, 1, d, 6, 0) for d in (1, 2, 3)]
    wh.append("forecasts", spark.createDataFrame([(t, t, 1, 43.0, -80.0, 1.0) for t in days], F_SCHEMA))
    storage.purge_range(wh, "2024-01-02 00:00:00", "2024-01-02 23:00:00", predictions_only=True)
    table = wh.table("forecasts")
    new_part = [p for p in table.parts if p.path == table.folder][0]
    written = [os.path.join(new_part.path, d) for d in os.listdir(new_part.path) if d.startswith("part=")]
    assert written and not any(name.startswith("day=") for d in written for name in os.listdir(d))  # none survived
    assert sorted(r["run_timestamp"] for r in wh.read("forecasts").collect()) == [days[0], days[2]]
    wh.append("forecasts", spark.createDataFrame([(days[1], days[1], 6, 43.0, -80.0, 2.0)], F_SCHEMA))
    assert wh.read("forecasts").count() == 3


def test_run_shape_lists_all_horizons_of_a_run(spark):
    rows = [(T0, T0 + timedelta(hours=h), h, lat, -80.0, 1.0) for lat, h in
            [(43.0, 6), (43.0, 1), (44.0, 1), (44.0, 12)]]
    nodes = spark.createDataFrame([(0, 43.0, -80.0)], "node_id bigint, lat double, lon double")
    [got] = reports.run_shape(spark.createDataFrame(rows, F_SCHEMA), nodes).collect()
    assert tuple(got) == (T0, [1, 6, 12], 2, 1, 4, T0, False)


def test_run_shape_groups_a_point_once_whatever_its_horizons(spark):
    """More horizons than bits in a number; the second run repeats one instead of having another."""
    rows = [(T0 + timedelta(hours=run), T0 + timedelta(hours=h), h, 43.0, lon, 1.0)
            for run in (0, 1) for lon in (-80.0, -81.0) for h in range(1, 131) if (run, lon, h) != (1, -80.0, 9)]
    rows.append((T0 + timedelta(hours=1), T0 + timedelta(hours=70), 70, 43.0, -80.0, 1.0))
    nodes = spark.createDataFrame([(0, 43.0, -80.0)], "node_id bigint, lat double, lon double")
    shape = reports.run_shape(spark.createDataFrame(rows, F_SCHEMA), nodes)
    got = {r["run_timestamp"]: tuple(r)[1:] for r in shape.collect()}
    assert got == {T0: ([*range(1, 131)], 2, 1, 260, T0, True), T0 + timedelta(hours=1): ([*range(1, 131)], 2, 1, 260, T0, False)}
    plan = shape._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(r"Aggregate\(keys=\[[^]]*horizon_hours", plan)


def test_persistence_uses_the_base_hour(spark):
    point = (43.0, -80.0)
    forecasts = spark.createDataFrame([(T0, T0 + timedelta(hours=h), h, *point, p) for h, p in [(1, 6.0), (6, 11.0)]], F_SCHEMA)
    truth = spark.createDataFrame([(T0 + timedelta(hours=h), *point, a) for h, a in [(1, 5.0), (6, 9.0)]], T_SCHEMA)
    obs = spark.createDataFrame([(T0 + timedelta(hours=h), None, *point, t + 273.15, 0.0, 0.0, 0.0, 0.0, 0.0)
                                 for h, t in [(0, 1.0), (1, 5.0)]], OBS_SCHEMA)
    got = {r["horizon_hours"]: (r["rmse_model"], r["rmse_persistence"], r["skill"], r["sample_count"])
           for r in metrics.persistence_skill(forecasts, truth, obs).collect()}
    assert got[1] == pytest.approx((1.0, 4.0, 0.75, 1))
    assert got[6] == pytest.approx((2.0, 8.0, 0.75, 1))
    assert got[None] == pytest.approx((2.5 ** 0.5, 40 ** 0.5, 0.75, 2))
