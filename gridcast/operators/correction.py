"""Forecasts corrected by their own recent errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.matching import FORECAST_COLS, match_grid

SERIES = ["lat", "lon", "horizon_hours"]
# What happens at the same moment of a series: errors that a run of that moment may use come before
# it, and errors that it may not use, or may still use, change after it.
BEFORE, RUN, AFTER = 0, 1, 2


def bias_correction(forecasts: DataFrame, truth: DataFrame, days: int = 30) -> DataFrame:
    """Every forecast row with the mean error of the same point and horizon over the past ``days``.

    A run uses the errors of earlier runs whose forecast time it has reached. Each series of a point and
    horizon is read once in the order of time: an error is added when its truth is known and taken away
    when its run is too old, so no run is paired with the runs before it. Sums are decimal, so that what
    is taken away leaves no remainder. Runs loaded several times count once; repeated rows are all kept.
    """
    pairs = match_grid(forecasts.select(*FORECAST_COLS).distinct(), truth.distinct())
    error = (F.col("predicted_temp") - F.col("actual_temp")).try_cast("decimal(28,14)")
    leaves = F.col("run_timestamp") + F.make_dt_interval(F.lit(days))
    past = pairs.filter(F.col("forecast_time") <= leaves).select(*SERIES, F.inline(F.array(
        F.struct(F.greatest("forecast_time", "run_timestamp").alias("at"),
                 F.when(F.col("forecast_time") > F.col("run_timestamp"), BEFORE).otherwise(AFTER).alias("turn"),
                 F.lit(1).alias("n"), error.alias("error")),
        F.struct(leaves.alias("at"), F.lit(AFTER).alias("turn"), F.lit(-1).alias("n"), (-error).alias("error")))))
    rows = forecasts.select(*FORECAST_COLS, F.col("run_timestamp").alias("at"), F.lit(RUN).alias("turn"))
    so_far = Window.partitionBy(*SERIES).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (rows.unionByName(past, allowMissingColumns=True)
              .withColumns({"n_past": F.coalesce(F.sum("n").over(so_far), F.lit(0)), "total": F.sum("error").over(so_far)})
              .filter(F.col("turn") == RUN))
    bias = F.when(F.col("n_past") > 0, F.col("total").cast("double") / F.col("n_past"))
    return summed.select(*FORECAST_COLS, "n_past", bias.alias("bias")).withColumn(
        "corrected_temp", F.col("predicted_temp") - F.coalesce("bias", F.lit(0.0)))
