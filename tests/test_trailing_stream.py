"""Reports stored by the trailing stream."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from gridcast.schemas import FORECASTS, GROUND_TRUTH
from gridcast.sources.store import Warehouse
from gridcast.streaming import trailing


def test_every_day_gets_a_stored_report(spark, tmp_path):
    day = datetime(2024, 1, 1)
    forecasts = spark.createDataFrame(
        [(day + timedelta(days=d), day + timedelta(days=d, hours=1), 1, 43.0, -80.0, 5.0) for d in (0, 40)], FORECASTS)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    trailing.tag_forecasts(forecasts).coalesce(1).write.parquet(source)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    trailing.stream_trailing_metrics(wh, source, out)
    stored = [r["evaluation_date"] for r in wh.read("eval_reports").collect()]
    assert sorted(stored) == [day + timedelta(days=d) for d in range(42)]
    # Truth that comes later replaces the reports of the days it touches.
    truth = spark.createDataFrame([(day + timedelta(hours=1), 43.0, -80.0, 7.0)], GROUND_TRUTH)
    trailing.tag_truth(truth).coalesce(1).write.mode("append").parquet(source)
    trailing.stream_trailing_metrics(wh, source, out)
    stored = {r["evaluation_date"]: json.loads(r["metrics"]) for r in wh.read("eval_reports").collect()}
    assert wh.read("eval_reports").count() == len(stored) == 42
    assert {(date - day).days for date, report in stored.items() if report["total_samples"]} == set(range(31))
