"""Stored tables as a later session finds them, the order of written rows, and small edge cases."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from gridcast.operators import reports, storage
from gridcast.sources.cache import observation_cache
from gridcast.sources.store import Warehouse
from tests.test_hand_cases import F_SCHEMA, OBS_SCHEMA, T0


def _runs(spark, *days, horizons=(1,)):
    rows = [(t, t, h, 43.0, -80.0, 1.0) for d in days for t in [datetime(2024, 1, d, 6)] for h in horizons]
    return spark.createDataFrame(rows, F_SCHEMA)


def _days(wh):
    return sorted(r["run_timestamp"].day for r in wh.read("forecasts").collect())


def test_purges_and_appends_outlast_the_session(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh = Warehouse(spark, root)
    wh.append("forecasts", _runs(spark, 1, 2, 3))
    storage.purge_range(wh, "2024-01-02 00:00:00", "2024-01-02 23:00:00")
    wh.append("forecasts", _runs(spark, 4))
    again = Warehouse(spark, root)
    assert _days(again) == [1, 3, 4]
    storage.purge_range(again, "2024-01-03 00:00:00", "2024-01-03 23:00:00")
    again.append("forecasts", _runs(spark, 2))
    assert _days(Warehouse(spark, root)) == [1, 2, 4]


def test_written_files_are_sorted(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("forecasts", _runs(spark, 1, 2, 1, 2, horizons=(48, 1, 12, 6)).coalesce(1), sort_by=["horizon_hours"])
    hours = [T0 + timedelta(hours=h) for h in (30, 2, 26, 1, 25, 3)]
    obs = spark.createDataFrame([(t, None, 43.0, -80.0, *[1.0] * 6) for t in hours], OBS_SCHEMA).coalesce(1)
    cache = str(tmp_path / "cache")
    assert observation_cache(spark, obs, cache, T0, T0 + timedelta(hours=26), 1).count() == 5
    assert observation_cache(spark, obs, cache, T0, T0 + timedelta(hours=40), 1).count() == 6
    for folder, column in ((f"{tmp_path}/wh", "horizon_hours"), (cache, "ts")):
        files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
        assert files
        for name in files:
            values = pq.ParquetFile(name).read([column]).column(column).to_pylist()
            assert values == sorted(values)


def test_other_horizons_keep_their_row(spark):
    row = reports.forecast_matrix(_runs(spark, 1, horizons=(3,))).first()
    assert row["lat"] == 43.0 and row["h1"] is None
