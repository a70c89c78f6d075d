"""Model output to forecast rows, and nested run lists to flat forecast tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expr import hours
from gridcast.schemas import HORIZONS

FORECAST_FIELDS = ["forecast_time", "horizon_hours", "lat", "lon", "predicted_temp"]


def forecast_rows(outputs: DataFrame, horizons: Sequence[int] = HORIZONS, values_col: str = "values") -> DataFrame:
    """Per-node arrays of horizon outputs to rows: ``forecast_time = base_time + horizon``.

    ``outputs`` has ``run_timestamp, base_time, lat, lon`` and an array whose position ``i`` holds
    the value for ``horizons[i]``.
    """
    hz = F.array(*[F.lit(int(h)).cast("long") for h in horizons])
    exploded = outputs.select("run_timestamp", "base_time", "lat", "lon",
                              F.posexplode(values_col).alias("_pos", "predicted_temp"))
    horizon = F.element_at(hz, F.col("_pos") + 1)
    return exploded.filter(F.col("_pos") < len(horizons)).select(
        "run_timestamp", (F.col("base_time") + hours(horizon.cast("int"))).alias("forecast_time"),
        horizon.alias("horizon_hours"), "lat", "lon", "predicted_temp")


def flatten_runs(nested: DataFrame, runs_col: str = "predictions") -> DataFrame:
    """One row per element of each run's forecast array; runs with an empty array add nothing."""
    return nested.select("run_timestamp", F.inline(runs_col)).select("run_timestamp", *FORECAST_FIELDS)


def nest_runs(forecasts: DataFrame, runs_col: str = "predictions") -> DataFrame:
    """Forecasts grouped into one row per run holding the array of its rows."""
    return forecasts.groupBy("run_timestamp").agg(
        F.collect_list(F.struct(*FORECAST_FIELDS)).alias(runs_col))
