"""Pair forecasts with ground truth.

``match_grid`` is an equi-join on time and two-decimal coordinates. ``match_nearest`` is a band
join written as an equi-join on time and a coarse cell, so that Spark never plans a nested loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expr import round_half_away, ts_lit
from gridcast.session import materialize

FORECAST_COLS = ["run_timestamp", "forecast_time", "horizon_hours", "lat", "lon", "predicted_temp"]
MATCH_COLS = FORECAST_COLS + ["actual_temp", "truth_lat", "truth_lon"]


def runs_between(forecasts: DataFrame, start, end,
                 column: str = "run_timestamp") -> DataFrame:
    """Rows with ``start <= column <= end``; either bound may be None. Pushed into the scan."""
    if start is not None:
        forecasts = forecasts.filter(F.col(column) >= ts_lit(start))
    if end is not None:
        forecasts = forecasts.filter(F.col(column) <= ts_lit(end))
    return forecasts


def match_grid(forecasts: DataFrame, truth: DataFrame, digits: int = 2) -> DataFrame:
    """Every forecast paired with every truth row at the same time and rounded position.

    Join multiplicity is kept on purpose: a truth row loaded twice gives two pairs. Truth with a
    NULL value is dropped before the join.
    """
    t = truth.filter(F.col("actual_temp").isNotNull()).select(
        F.col("timestamp").alias("forecast_time"),
        round_half_away("lat", digits).alias("_rlat"),
        round_half_away("lon", digits).alias("_rlon"),
        "actual_temp",
        F.col("lat").alias("truth_lat"),
        F.col("lon").alias("truth_lon"),
    )
    f = forecasts.select(*FORECAST_COLS).withColumns(
        {"_rlat": round_half_away("lat", digits), "_rlon": round_half_away("lon", digits)})
    return f.join(t, on=["forecast_time", "_rlat", "_rlon"], how="inner").select(*MATCH_COLS)


def nearest_truth(points: DataFrame, truth: DataFrame, tolerance_km: float = 5.0,
                  km_per_deg_lat: float = 111.0, km_per_deg_lon: float = 78.0) -> DataFrame:
    """For distinct ``(forecast_time, lat, lon)`` points, the closest truth inside the tolerance box.

    The box is ``|dlat| <= km / 111`` and ``|dlon| <= km / 78``; closeness is Euclidean in degrees
    and ties go to the smaller truth lat, lon, then value. A truth row at exactly the point's
    position is always the closest, so points are first matched by an equi-join on time and
    position (the usual case on a shared grid). Only the points left over go through the band
    search, if their hour has truth at all: truth is bucketed into cells the size of the box and each point probes its 3 x 3
    cells, an equi-join on ``(time, cell)`` with a handful of candidates per point.
    """
    box_lat = tolerance_km / km_per_deg_lat
    box_lon = tolerance_km / km_per_deg_lon
    valid = truth.filter(F.col("actual_temp").isNotNull()).select(
        F.col("timestamp").alias("forecast_time"), F.col("lat").alias("truth_lat"), F.col("lon").alias("truth_lon"),
        "actual_temp")
    at_points = valid.groupBy("forecast_time", F.col("truth_lat").alias("lat"), F.col("truth_lon").alias("lon")).agg(
        F.min("actual_temp").alias("actual_temp"))
    found = materialize(points.select("forecast_time", "lat", "lon")
                        .join(valid.select("forecast_time").distinct(), on="forecast_time", how="left_semi")
                        .join(at_points, on=["forecast_time", "lat", "lon"], how="left"))
    exact = found.filter(F.col("actual_temp").isNotNull()).select(
        "*", F.col("lat").alias("truth_lat"), F.col("lon").alias("truth_lon"))
    rest = found.filter(F.col("actual_temp").isNull())
    t = valid.withColumns({"_clat": F.floor(F.col("truth_lat") / box_lat), "_clon": F.floor(F.col("truth_lon") / box_lon)})
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    p = (rest.withColumn("_dlat", F.explode(offsets)).withColumn("_dlon", F.explode(offsets))
         .select("forecast_time", "lat", "lon",
                 (F.floor(F.col("lat") / box_lat) + F.col("_dlat")).alias("_clat"),
                 (F.floor(F.col("lon") / box_lon) + F.col("_dlon")).alias("_clon")))
    cand = p.join(t, on=["forecast_time", "_clat", "_clon"], how="inner").filter(
        (F.abs(F.col("truth_lat") - F.col("lat")) <= F.lit(box_lat))
        & (F.abs(F.col("truth_lon") - F.col("lon")) <= F.lit(box_lon)))
    dist = F.sqrt((F.col("truth_lat") - F.col("lat")) ** 2 + (F.col("truth_lon") - F.col("lon")) ** 2)
    best = cand.groupBy("forecast_time", "lat", "lon").agg(
        F.min(F.struct(dist.alias("d"), "truth_lat", "truth_lon", "actual_temp")).alias("_best"))
    banded = best.select("forecast_time", "lat", "lon", "_best.actual_temp", "_best.truth_lat", "_best.truth_lon")
    return exact.unionByName(banded)


def match_nearest(forecasts: DataFrame, truth: DataFrame, tolerance_km: float = 5.0,
                  km_per_deg_lat: float = 111.0, km_per_deg_lon: float = 78.0) -> DataFrame:
    """Each forecast row with its nearest truth (see ``nearest_truth``); unmatched rows are dropped.

    The search runs once per distinct time and point rather than once per forecast row, since
    every run and horizon that targets the same hour and point gets the same answer. Repeated
    forecast rows are each kept by the final equi-join.
    """
    f = forecasts.select(*FORECAST_COLS)
    points = f.select("forecast_time", "lat", "lon").distinct()
    best = nearest_truth(points, truth, tolerance_km, km_per_deg_lat, km_per_deg_lon)
    return f.join(best, on=["forecast_time", "lat", "lon"], how="inner").select(*MATCH_COLS)


def truth_for_predictions(forecasts: DataFrame, obs: DataFrame, start=None, end=None) -> DataFrame:
    """Ground truth from observations covering the time span and bounding box of a forecast set.

    The set's bounds are one small aggregate; they come back as literals so the time and box
    filters reach the observation scan. No selected forecast gives no rows.
    """
    from gridcast.operators.features import truth_from_observations

    sel = runs_between(forecasts, start, end)
    b = sel.agg(F.unix_micros(F.min("forecast_time")).alias("t0"), F.unix_micros(F.max("forecast_time")).alias("t1"),
                F.min("lat").alias("y0"), F.max("lat").alias("y1"),
                F.min("lon").alias("x0"), F.max("lon").alias("x1")).first()
    if b["t0"] is None:
        return truth_from_observations(obs).limit(0)
    box = obs.filter(F.col("ts").between(ts_lit(b["t0"]), ts_lit(b["t1"]))
                     & F.col("lat").between(b["y0"], b["y1"]) & F.col("lon").between(b["x0"], b["x1"]))
    return truth_from_observations(box)
