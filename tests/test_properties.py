"""Distributed operators against brute force, round trips and laws."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import features, matching, metrics, reports, storage
from gridcast.sources import cache, snapshots
from gridcast.sources.store import Warehouse
from gridcast.sources.tables import read_table, table_path


def test_match_nearest_plan_is_an_equi_join(spark, small_dir):
    f, t = read_table(spark, small_dir, "forecasts"), read_table(spark, small_dir, "observed_temps")
    plan = matching.match_nearest(f, t)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_period_filter_reaches_the_scan(spark, small_dir):
    f, t = read_table(spark, small_dir, "forecasts"), read_table(spark, small_dir, "observed_temps")
    pairs = matching.match_grid(matching.runs_between(f, "2024-03-30 00:00:00", "2024-04-02 00:00:00"), t)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(run_timestamp" in plan


def _cells_by_hour(spark, folder):
    obs, nodes, edges = (read_table(spark, folder, n) for n in ("grid_obs", "grid_nodes", "grid_edges"))
    cells = features.observation_cells(obs, nodes).collect()
    nbrs = defaultdict(set)
    for e in edges.collect():
        if e["src"] != e["dst"]:
            nbrs[e["src"]].add(e["dst"])
            nbrs[e["dst"]].add(e["src"])
    return obs, nodes, edges, cells, nbrs


def test_error_percentiles_rank_tolerance(spark, small_dir):
    f, t = read_table(spark, small_dir, "forecasts"), read_table(spark, small_dir, "observed_temps")
    pairs = matching.match_grid(f, t)
    errs = defaultdict(list)
    for r in pairs.select("horizon_hours", F.abs(F.col("predicted_temp") - F.col("actual_temp")).alias("a")).collect():
        errs[r["horizon_hours"]].append(r["a"])
        errs[None].append(r["a"])
    for row in metrics.error_percentiles(pairs).collect():
        vals = sorted(errs[row["horizon_hours"]])
        n = len(vals)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(r - q * n) for r in ranks) <= max(0.001 * n, 1)


def test_mae_never_exceeds_rmse(spark, small_dir):
    f, t = read_table(spark, small_dir, "forecasts"), read_table(spark, small_dir, "observed_temps")
    for r in metrics.period_metrics(f, t, None, None).collect():
        if r["sample_count"]:
            assert r["mae"] <= r["rmse"] + 1e-12


def test_region_crop_is_idempotent(spark, small_dir):
    obs = read_table(spark, small_dir, "grid_obs")
    once = features.region_crop(obs)
    assert once.exceptAll(features.region_crop(once)).count() == 0


def test_union_keeps_every_row(spark, small_dir, tmp_path):
    obs = read_table(spark, small_dir, "grid_obs")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    obs.limit(100).write.parquet(a)
    obs.write.parquet(b)
    both = snapshots.union_snapshots(spark, [a, b])
    assert both.count() == 100 + obs.count()
    with pytest.raises(ValueError):
        snapshots.union_snapshots(spark, [])


def test_observation_cache_reuses_and_reruns_are_noops(spark, small_dir, tmp_path):
    obs = read_table(spark, small_dir, "grid_obs")
    lo, hi = obs.agg(F.min("ts"), F.max("ts")).first()
    lo_s, hi_s = lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S")
    mid = datetime.fromtimestamp((lo.timestamp() + hi.timestamp()) / 2).strftime("%Y-%m-%d %H:%M:%S")
    path = str(tmp_path / "cache")
    cache.observation_cache(spark, obs, path, lo_s, mid)
    full = cache.observation_cache(spark, obs, path, lo_s, hi_s)
    fresh = cache.normalise_observations(obs)
    assert full.exceptAll(fresh).count() == 0 and fresh.exceptAll(full).count() == 0
    files_before = set(cache.read_cache(spark, path).inputFiles())
    again = cache.observation_cache(spark, obs, path, lo_s, hi_s)
    assert again.count() == full.count()
    assert set(cache.read_cache(spark, path).inputFiles()) == files_before


def test_reloads_store_nothing(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), {"forecasts": table_path(small_dir, "forecasts"),
                                                  "observed_temps": table_path(small_dir, "observed_temps")})
    obs = read_table(spark, small_dir, "grid_obs")
    first = storage.store_ground_truth(wh, obs, "2024-01-01 00:00:00", "2025-01-01 00:00:00").count()
    second = storage.store_ground_truth(wh, obs, "2024-01-01 00:00:00", "2025-01-01 00:00:00").count()
    assert first > 0 and second == 0
    f = read_table(spark, small_dir, "forecasts")
    shifted = f.withColumn("run_timestamp", F.col("run_timestamp") + F.expr("INTERVAL 3650 DAYS"))
    one = storage.store_predictions(wh, shifted).collect()
    two = storage.store_predictions(wh, shifted).collect()
    assert {r["status"] for r in one} == {"stored"} and {r["status"] for r in two} == {"skipped"}
    assert wh.read("forecasts").count() == 2 * f.count()


def test_sample_is_stable_for_a_seed(spark, small_dir):
    nodes = read_table(spark, small_dir, "grid_nodes")
    a = [r["node_id"] for r in reports.sample_nodes(nodes, 5, 11).collect()]
    b = [r["node_id"] for r in reports.sample_nodes(nodes, 5, 11).collect()]
    assert a == b and len(set(a)) == min(5, nodes.count())


def test_voronoi_cells_equal_all_pairs_clipping(spark):
    import numpy as np

    from gridcast.operators.voronoi import clip_cell, voronoi_cells
    rnd = random.Random(3)
    pts = [(rnd.uniform(42.05, 44.95), rnd.uniform(-80.95, -78.05)) for _ in range(60)]
    pts += [(42.0 + 0.02 * i, -81.0 + 0.03 * j) for i in range(5) for j in range(5)]  # a dense corner block
    run = datetime(2024, 1, 1, 0, 0)
    f = spark.createDataFrame([(run, run, 1, a, b, float(i)) for i, (a, b) in enumerate(pts)],
                              "run_timestamp timestamp, forecast_time timestamp, horizon_hours bigint, lat double, "
                              "lon double, predicted_temp double")
    got = {(r["lat"], r["lon"]): r for r in voronoi_cells(f, "2024-01-01 00:00:00", 1).collect()}
    assert len(got) == len(pts)
    assert sum(r["area"] for r in got.values()) == pytest.approx(9.0, abs=1e-9)
    box = (-81.0, 42.0, -78.0, 45.0)
    arr = np.array([[b, a] for a, b in pts])
    for a, b in pts:
        others = arr[~((arr[:, 0] == b) & (arr[:, 1] == a))]
        poly = clip_cell(b, a, others, box)
        x, y = poly[:, 0], poly[:, 1]
        area = 0.5 * abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))
        assert got[(a, b)]["area"] == pytest.approx(area, abs=1e-12)
        assert got[(a, b)]["n_vertices"] == len(poly)


def test_voronoi_cells_with_a_dense_cluster(spark):
    from gridcast.operators.voronoi import voronoi_cells
    rnd = random.Random(8)
    pts = {(round(rnd.uniform(42.05, 44.95), 6), round(rnd.uniform(-80.95, -78.05), 6)) for _ in range(40)}
    pts |= {(round(43.5 + rnd.uniform(0, 0.01), 7), round(-79.5 + rnd.uniform(0, 0.01), 7)) for _ in range(300)}
    run = datetime(2024, 1, 1, 0, 0)
    f = spark.createDataFrame([(run, run, 1, a, b, 0.0) for a, b in pts],
                              "run_timestamp timestamp, forecast_time timestamp, horizon_hours bigint, lat double, "
                              "lon double, predicted_temp double")
    got = voronoi_cells(f, "2024-01-01 00:00:00", 1, max_per_bucket=8).collect()
    assert len(got) == len(pts)
    assert sum(r["area"] for r in got) == pytest.approx(9.0, abs=1e-9)
