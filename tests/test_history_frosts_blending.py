"""Gap filling, frost warnings and blended forecasts against plain loops over made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta
from math import isnan

import numpy as np
import pytest

from gridcast.operators.blending import blended_forecast
from gridcast.operators.frosts import frost_warnings
from gridcast.operators.history import gapless_history
from gridcast.schemas import FEATURES, FORECASTS, GROUND_TRUTH, OBSERVATIONS

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


def test_gaps_are_filled_up_to_the_limit(spark):
    rng = np.random.default_rng(2)
    places = {7: (43.0, -80.0), 3: (43.0, -79.5), 5: (44.0, -79.5)}  # the last one is never observed
    rows = []
    for h in np.flatnonzero(rng.random(80) < 0.5).tolist() + [0, 80]:
        for node in (7, 3):
            values = [[None, float("nan"), float(rng.integers(250, 300))][min(2, rng.integers(0, 6))] for _ in FEATURES]
            rows.append((START + h * HOUR, None, *places[node], *values))
    rows += rows[:9] + [(START + timedelta(minutes=90), None, 43.0, -80.0, *[1.0] * 6), (START + HOUR, None, 10.0, 10.0, *[1.0] * 6)]
    values = defaultdict(list)
    for ts, _, lat, lon, *features in rows:
        for name, value in zip(FEATURES, features):
            if value is not None and not isnan(value):
                values[lat, lon, name, (ts - START) / HOUR].append(value)
    want = {}
    for node, place in places.items():
        for h in range(81):
            line, filled = [], 0
            for name in FEATURES:
                at = {t: np.mean(values[*place, name, t]) for t in range(81) if (*place, name, t) in values}
                a, b = max((t for t in at if t <= h), default=None), min((t for t in at if t >= h), default=None)
                close = a is not None and b is not None and b - a <= 6
                line.append(at[h] if h in at else at[a] + (at[b] - at[a]) * (h - a) / (b - a) if close else None)
                filled += h not in at and close
            want[START + h * HOUR, node] = (*place, *line, filled)
    nodes = spark.createDataFrame([(n, *p) for n, p in places.items()], "node_id bigint, lat double, lon double")
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    got = gapless_history(obs, nodes).collect()
    assert len(got) == len(want)
    for row in got:
        for a, b in zip(row[2:], want[row.ts, row.node_id], strict=True):
            assert a == (b if b is None else pytest.approx(b))
    assert gapless_history(obs.limit(0), nodes).count() == 0


def test_frosts_and_their_warnings(spark):
    rng = np.random.default_rng(3)
    truth = [(START + int(h) * HOUR, 43.001, -80.0, [None, float("nan"), -2.0, -1.0, 0.0, 0.5][rng.integers(0, 6)])
             for h in rng.choice(400, 250)]
    forecasts = [(START + int(r) * HOUR, START + int(r + h) * HOUR, h, 43.0, -80.004, float(rng.integers(-2, 6)))
                 for r in rng.choice(400, 90) for h in (1, 6, 24)]
    forecasts += forecasts[:50]
    least = {}
    for time, _, _, temp in truth:
        if temp is not None and not isnan(temp):
            least[time] = min(temp, least.get(time, temp))
    frosts, before = [], None
    for time in sorted(least):
        if least[time] <= 0:
            if before is None or least[before] > 0 or time - before > 6 * HOUR:
                frosts.append([])
            frosts[-1].append(time)
        before = time
    want = {}
    for times in frosts:
        runs = [f for f in forecasts if times[0] <= f[1] <= times[-1] and f[0] < times[0]]
        warned = {f[0] for f in runs if f[5] <= 0}
        first = min(warned, default=None)
        want[times[0]] = (times[-1], min(least[t] for t in times), len({f[0] for f in runs}), len(warned), first,
                          first and (times[0] - first) / HOUR)
    got = frost_warnings(spark.createDataFrame(forecasts, FORECASTS), spark.createDataFrame(truth, GROUND_TRUTH)).collect()
    assert len(got) == len(want) and {r.start_time: tuple(r[3:]) for r in got} == want
    assert any(w[3] for w in want.values()) and any(not w[2] for w in want.values())


def plain_blend(forecasts, truth, days=30) -> dict:
    forecasts = set(forecasts)
    known = {t[0]: set() for t in truth}
    for t in truth:
        known[t[0]].add(t)
    pairs = [(f, f[5] - t[3]) for f in forecasts for t in known.get(f[1], ()) if t[3] is not None]
    out, weights = {}, {}
    for run, time in {f[:2] for f in forecasts}:
        members = [f for f in forecasts if f[1] == time and f[0] <= run]
        for h in {f[2] for f in members}:
            if (run, h) not in weights:
                errors = [e * e for f, e in pairs if f[2] == h and run - timedelta(days=days) <= f[0] < run and f[1] <= run]
                weights[run, h] = 1 / np.mean(errors) if any(errors) else None
        own = [weights[run, f[2]] for f in members]
        temps = [f[5] for f in members]
        out[run, time] = len(members), np.average(temps, weights=None if None in own else own), np.std(temps)
    return out


def test_blended_forecasts(spark):
    """Runs with missing horizons, some loaded twice or again with another value."""
    rng = np.random.default_rng(4)
    forecasts = [(START + int(r) * HOUR, START + int(r + h) * HOUR, h, 43.0, -80.0, float(rng.integers(-9, 9)))
                 for r in rng.choice(150, 70) * 6 for h in (0, 6, 12, 24) if rng.random() < 0.8]
    forecasts += forecasts[:30]
    truth = [(START + h * HOUR, 43.001, -80.0, None if h % 5 == 0 else h % 11 / 3) for h in range(0, 950, 3)]
    truth += truth[:60]

    def blend(forecasts, truth) -> dict:
        rows = blended_forecast(spark.createDataFrame(forecasts, FORECASTS), spark.createDataFrame(truth, GROUND_TRUTH)).collect()
        found = {tuple(r[:2]): tuple(r[4:]) for r in rows}
        assert len(found) == len(rows)
        return found

    got, want = blend(forecasts, truth), plain_blend(forecasts, truth)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    # What is run or observed later changes nothing.
    cut = START + timedelta(days=20)
    before = blend([f for f in forecasts if f[0] <= cut], [t for t in truth if t[0] <= cut])
    assert before == {k: pytest.approx(v) for k, v in got.items() if k[0] <= cut}


def test_a_blend_worked_by_hand(spark):
    """Errors 1 and sqrt(2) make the weights 1 and 1/2."""
    at = [START + h * HOUR for h in range(9)]
    forecasts = [(at[0], at[1], 1, 43.0, -80.0, 1.0), (at[0], at[2], 2, 43.0, -80.0, 2 ** 0.5),
                 (at[4], at[6], 2, 43.0, -80.0, 13.0), (at[5], at[6], 1, 43.0, -80.0, 10.0)]
    truth = [(at[1], 43.0, -80.0, 0.0), (at[2], 43.0, -80.0, 0.0)]
    rows = blended_forecast(spark.createDataFrame(forecasts, FORECASTS), spark.createDataFrame(truth, GROUND_TRUTH)).collect()
    assert [tuple(r[4:]) for r in rows if r.run_timestamp == at[5]] == [(2, pytest.approx(11.0), pytest.approx(1.5))]


def test_forecasts_are_not_shuffled_again_for_their_weights(spark):
    rows = [(START, START + HOUR, 1, 43.0, -80.0, 1.0)]
    blended = blended_forecast(spark.createDataFrame(rows, FORECASTS), spark.createDataFrame([], GROUND_TRUTH))
    plan = blended._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"(\w+) \[run_timestamp#\d+\], \[run_timestamp#\d+\], LeftOuter", plan) == ["BroadcastHashJoin"]
