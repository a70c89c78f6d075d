"""Observed frosts and how early the forecasts warned of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.expr import hours, nan_to_null, round_half_away

POINT = ["lat", "lon"]


def observed_frosts(truth: DataFrame, threshold: float = 0.0, max_gap: int = 6) -> DataFrame:
    """The longest series of a point's successive values at or below ``threshold``.

    A gap of more than ``max_gap`` hours ends a series. Points are rounded to two decimals; of several
    values at a time the least counts, null and NaN left out. Columns: lat, lon, start_time, end_time, min_temp.
    """
    values = (truth.select("timestamp", *[round_half_away(c, 2).alias(c) for c in POINT], nan_to_null("actual_temp").alias("temp"))
              .groupBy(*POINT, "timestamp").agg(F.min("temp").alias("temp")).filter("temp is not null"))
    in_order = Window.partitionBy(*POINT).orderBy("timestamp")
    cold = F.col("temp") <= threshold
    goes_on = F.lag(cold).over(in_order) & (F.lag("timestamp").over(in_order) + hours(max_gap) >= F.col("timestamp"))
    marked = values.withColumn("starts", (cold & ~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "frost", F.sum("starts").over(in_order))
    return marked.filter(cold).groupBy(*POINT, "frost").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.min("temp").alias("min_temp")).drop("frost")


def frost_warnings(forecasts: DataFrame, truth: DataFrame, threshold: float = 0.0, max_gap: int = 6) -> DataFrame:
    """Every observed frost with the runs before its start that forecast it.

    n_runs counts the runs with a forecast for any time of the frost, n_warned those that forecast
    ``threshold`` or less for one. The first of these and its lead in hours are null if none did. Forecasts
    meet the frosts of their point by day, so that no point's forecasts are paired with all its frosts.
    """
    frosts = observed_frosts(truth, threshold, max_gap)
    said = forecasts.select("run_timestamp", "forecast_time", *[round_half_away(c, 2).alias(c) for c in POINT],
                            (F.coalesce("predicted_temp", F.lit(float("nan"))) <= threshold).alias("warned"))
    said = said.groupBy(*POINT, "run_timestamp", "forecast_time").agg(F.max("warned").alias("warned")).withColumn(
        "day", F.to_date("forecast_time"))
    days = frosts.select(*POINT, "start_time", "end_time", F.explode(
        F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    runs = (days.join(said, [*POINT, "day"])
            .filter(F.col("forecast_time").between(F.col("start_time"), F.col("end_time")) & (F.col("run_timestamp") < F.col("start_time")))
            .groupBy(*POINT, "start_time", "run_timestamp").agg(F.max("warned").alias("warned")))
    warnings = runs.groupBy(*POINT, "start_time").agg(
        F.count("*").alias("n_runs"), F.count_if("warned").alias("n_warned"),
        F.min(F.when(F.col("warned"), F.col("run_timestamp"))).alias("first_warning"))
    lead = (F.unix_micros("start_time") - F.unix_micros("first_warning")) / 3.6e9
    return frosts.join(warnings, [*POINT, "start_time"], "left").select(
        *POINT, "start_time", "end_time", "min_temp", F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
        F.coalesce("n_warned", F.lit(0)).alias("n_warned"), "first_warning", lead.alias("lead_hours"))
