"""Compaction of the stored tables: which rows stay, and what a stopped job leaves."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from math import isnan

import numpy as np
import pytest

from gridcast.operators.storage import compact_store
from gridcast.schemas import FORECASTS, GROUND_TRUTH
from gridcast.session import scratch_path
from gridcast.sources.store import Warehouse

START = datetime(2024, 1, 1)


def loads(seed: int) -> list[list[tuple]]:
    """Made-up truth in several loads that repeat, revise and blank each other's values."""
    rng = np.random.default_rng(seed)
    return [[(START + timedelta(hours=int(h)), 43.0, -80.0, [None, float("nan"), 4.0, 4.5, 5.0][rng.integers(0, 5)])
             for h in rng.integers(0, 60, 50)] for _ in range(3)]


def expected(rows: list[tuple]) -> tuple[dict, dict]:
    values = defaultdict(list)
    for *key, value in rows:
        values[tuple(key)].append(None if value is None or isnan(value) else value)
    kept = {k: next((v for v in reversed(vs) if v is not None), None) for k, vs in values.items()}
    days = {}
    for day in {k[0].date() for k in kept}:
        own = [k for k in kept if k[0].date() == day]
        known = [kept[k] for k in own if kept[k] is not None]
        days["observed_temps", day] = (sum(len(values[k]) for k in own), len(own),
                                       sum(len(set(values[k]) - {None}) > 1 for k in own), pytest.approx(np.mean(known)))
    return kept, days


def stored(wh: Warehouse) -> dict:
    rows = wh.read("observed_temps").collect()
    assert len({tuple(r[:3]) for r in rows}) == len(rows)
    return {tuple(r[:3]): r[3] for r in rows}


def report(df) -> dict:
    return {tuple(r[:2]): tuple(r[2:]) for r in df.collect()}


def test_the_last_value_of_each_key_stays(spark):
    first, *later = loads(5)
    root = scratch_path(spark, "compaction")
    spark.createDataFrame(first, GROUND_TRUTH).coalesce(1).write.parquet(f"{root}-source")
    wh = Warehouse(spark, root, {"observed_temps": f"{root}-source"})
    for n, rows in enumerate(later):
        # One file for each load: rows of one load keep their order.
        for day in sorted({r[0].date() for r in rows}):
            of_day = [r for r in rows if r[0].date() == day]
            wh.append("observed_temps", spark.createDataFrame(of_day, GROUND_TRUTH).coalesce(1), once=f"load-{n}-{day}")
    kept, days = expected([*first, *(r for rows in later for r in rows)])
    assert report(compact_store(wh)) == days
    again = Warehouse(spark, root, {"observed_temps": f"{root}-source"})
    assert stored(wh) == stored(again) == kept
    # Nothing is left to remove, and loads are still known by name.
    assert all(before == after == len([k for k in kept if k[0].date() == day]) and not revised
               for (_, day), (before, after, revised, _) in report(compact_store(again)).items())
    again.append("observed_temps", spark.createDataFrame(later[0], GROUND_TRUTH), once=f"load-0-{later[0][0][0].date()}")
    assert stored(again) == kept


def test_a_stopped_job_loses_nothing(spark, monkeypatch):
    rows = loads(6)[0]
    root = scratch_path(spark, "compaction")
    wh = Warehouse(spark, root)
    wh.append("observed_temps", spark.createDataFrame(rows, GROUND_TRUTH).coalesce(1))
    wh.append("forecasts", spark.createDataFrame([(START, START, 1, 43.0, -80.0, 1.0)] * 2, FORECASTS))
    rewrite = Warehouse.rewrite

    def stop(self, name, kept):
        if name == "observed_temps":
            raise KeyboardInterrupt
        return rewrite(self, name, kept)

    monkeypatch.setattr(Warehouse, "rewrite", stop)
    with pytest.raises(KeyboardInterrupt):
        compact_store(wh)
    monkeypatch.undo()
    wh = Warehouse(spark, root)
    assert (wh.read("forecasts").count(), wh.read("observed_temps").count()) == (1, len(rows))
    compact_store(wh)
    assert stored(wh) == expected(rows)[0]


def test_empty_tables(spark):
    assert compact_store(Warehouse(spark, scratch_path(spark, "compaction"))).count() == 0
