"""Frost areas and bias correction against plain searches."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from gridcast.operators.areas import frost_areas
from gridcast.operators.correction import bias_correction
from gridcast.plans import verification
from gridcast.schemas import FORECASTS, GROUND_TRUTH
from gridcast.sources.tables import read_table

START = datetime(2024, 1, 1)


def plain_areas(forecasts, nodes, edges) -> dict:
    at = {(n.lat, n.lon): n.node_id for n in nodes}
    place = {n.node_id: (n.lat, n.lon) for n in nodes}
    linked = defaultdict(set)
    for e in edges:
        linked[e.src].add(e.dst)
        linked[e.dst].add(e.src)
    maps = defaultdict(dict)
    for f in forecasts:
        node = at.get((f.lat, f.lon))
        if node is not None and f.predicted_temp <= 0:
            own = maps[f.run_timestamp, f.forecast_time]
            own[node] = min(own.get(node, 0.0), f.predicted_temp)
    found = {}
    for key, cold in maps.items():
        left = set(cold)
        while left:
            area, todo = set(), [min(left)]
            while todo:
                node = todo.pop()
                if node in left:
                    left.remove(node)
                    area.add(node)
                    todo.extend(linked[node])
            lats, lons = zip(*(place[n] for n in area))
            found[*key, min(area)] = (len(area), min(cold[n] for n in area), min(lats), max(lats), min(lons), max(lons))
    return found


def as_map(rows) -> dict:
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_areas_of_the_tables(spark, small_dir):
    tables = [read_table(spark, small_dir, name).collect() for name in ("forecasts", "grid_nodes", "grid_edges")]
    got = verification.frost_areas(spark, small_dir).collect()
    assert as_map(got) == plain_areas(*tables) and len(got) == len(as_map(got))


def test_maps_carry_the_links_of_their_cold_nodes_only(spark, monkeypatch):
    """One cold node in a tile of 900 must not bring along the links of all the others."""
    sent, frame = [], type(spark.range(0))
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, *args: sent.append(df.toArrow().nbytes) or run(df, *args))
    nodes = [(30 * y + x, 43 + y / 32, -80 + x / 32) for y in range(30) for x in range(30)]
    edges = [(n, n + step, 1.0) for n, _, _ in nodes for step in (1, 30) if n + step < 900]
    forecasts = [(START, START + timedelta(hours=h), h, *nodes[n][1:], -1.0) for h, n in ((1, 400), (2, 401))]
    got = frost_areas(spark.createDataFrame(forecasts, FORECASTS),
                      spark.createDataFrame(nodes, "node_id bigint, lat double, lon double"),
                      spark.createDataFrame(edges, "src bigint, dst bigint, weight double")).collect()
    assert {r["area_id"] for r in got} == {400, 401} and sum(sent) < 1000


def test_areas_across_tiles(spark):
    """A 12 x 12 grid with a snake from corner to corner, and random maps."""
    size = 12
    nodes = [(y * size + x, 40 + y / 10, -80 + x / 10) for y in range(size) for x in range(size)]
    edges = [(n, n + step, 1.0) for n, _, _ in nodes for step in (1, size) if n + step < size * size and (step > 1 or (n + 1) % size)]
    snake = {n for n, _, _ in nodes if n // size % 2 == 0 or n % size == (size - 1) * (n // size % 4 == 1)}
    rng = np.random.default_rng(0)
    maps = [snake, set(range(size * size)), *(set(np.flatnonzero(rng.random(size * size) < 0.55).tolist()) for _ in range(4))]
    rows = [(START, START + timedelta(hours=h), h, lat, lon, -1.0 - n if n in cold else 1.0)
            for h, cold in enumerate(maps) for n, lat, lon in nodes]
    tables = [spark.createDataFrame(rows, FORECASTS), spark.createDataFrame(nodes, "node_id bigint, lat double, lon double"),
              spark.createDataFrame(edges, "src bigint, dst bigint, weight double")]
    got = as_map(frost_areas(*tables, tile_degrees=0.25).collect())
    assert got == plain_areas(*(t.collect() for t in tables))
    assert got[START, START, 0][0] == len(snake)


def plain_corrections(forecasts, truth, days=30) -> list[tuple]:
    known = defaultdict(set)
    for t in truth:
        if t.actual_temp is not None:
            known[t.timestamp, round(t.lat, 2), round(t.lon, 2)].add(tuple(t))
    past = defaultdict(list)
    for f in set(map(tuple, forecasts)):
        for t in known[f[1], round(f[3], 2), round(f[4], 2)]:
            past[f[2:5]].append((f[0], f[1], f[5] - t[3]))
    out = []
    for f in map(tuple, forecasts):
        errors = [e for run, time, e in past[f[2:5]] if f[0] - timedelta(days=days) <= run < f[0] and time <= f[0]]
        bias = sum(errors) / len(errors) if errors else None
        out.append((*f, len(errors), bias, f[5] - (bias or 0)))
    return out


def same(got, want) -> bool:
    def ordered(rows):
        return sorted(rows, key=lambda r: (*r[:7],))
    got, want = ordered(map(tuple, got)), ordered(want)
    return [r[:7] for r in got] == [r[:7] for r in want] and all(
        (a[7] is None) == (b[7] is None) and a[7:] == pytest.approx(b[7:], abs=1e-9) for a, b in zip(got, want))


def test_corrections(spark):
    """Random runs, some loaded twice, with forecast times before, at and after the run."""
    rng = np.random.default_rng(1)
    rows = [(START + timedelta(hours=int(r)), START + timedelta(hours=int(r + rng.integers(-2, 60))), int(h), 43.0, -80.0 + p,
             float(rng.integers(-9, 9))) for r in rng.choice(24 * 70, 90) for h in (1, 6) for p in (0, 1)]
    rows += rows[:40]
    truth = [(START + timedelta(hours=h), 43.001, -80.0 + p, None if h % 7 == 0 else h % 11 / 3) for h in range(24 * 74) for p in (0, 1)]
    truth += truth[:900] + [(START + timedelta(hours=h), 43.0, -80.0, 4.5) for h in range(500)]
    forecasts, truth = spark.createDataFrame(rows, FORECASTS), spark.createDataFrame(truth, GROUND_TRUTH)
    got = bias_correction(forecasts, truth).collect()
    assert same(got, plain_corrections(forecasts.collect(), truth.collect()))
    # What is run or observed later changes nothing.
    cut = START + timedelta(days=40)
    before = bias_correction(forecasts.filter(forecasts.run_timestamp <= cut), truth.filter(truth.timestamp <= cut)).collect()
    assert same(before, [tuple(r) for r in got if r.run_timestamp <= cut])


def test_a_worked_example(spark):
    times = [START + timedelta(hours=h) for h in (0, 1, 2, 9)]
    forecasts = [(times[0], times[1], 1, 43.0, -80.0, 5.0), (times[1], times[2], 1, 43.0, -80.0, 7.0), (times[3], times[3], 1, 43.0, -80.0, 10.0)]
    truth = [(times[1], 43.0, -80.0, 4.0), (times[2], 43.0, -80.0, 5.0)]
    got = bias_correction(spark.createDataFrame(forecasts, FORECASTS), spark.createDataFrame(truth, GROUND_TRUTH)).collect()
    assert {r.run_timestamp: tuple(r[6:]) for r in got} == {
        times[0]: (0, None, 5.0), times[1]: (1, 1.0, 6.0), times[3]: (2, 1.5, 8.5)}
