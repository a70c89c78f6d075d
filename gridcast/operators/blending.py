"""One forecast from all runs that reach the same time and point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.correction import AFTER, BEFORE, RUN
from gridcast.operators.matching import FORECAST_COLS, match_grid


def recent_errors(forecasts: DataFrame, truth: DataFrame, days: int = 30) -> DataFrame:
    """Per run, a map from horizon to the mean squared error that was known when the run was made.

    It covers runs of the ``days`` before whose forecast time had been reached. Squared errors are summed
    per run and horizon first; then each horizon is read once in the order of time, adding a sum when its
    truth is known and taking it away when its run is too old. Sums are decimal, so nothing remains of
    what is taken away. Only the distinct horizons come to the driver.
    """
    error = F.col("predicted_temp") - F.col("actual_temp")
    squared = (error * error).try_cast("decimal(28,18)")
    sums = match_grid(forecasts.select(*FORECAST_COLS).distinct(), truth.distinct()).distinct().groupBy(
        "horizon_hours", "run_timestamp", "forecast_time").agg(F.sum(squared).alias("squared"), F.count(squared).alias("n"))
    leaves = F.col("run_timestamp") + F.make_dt_interval(F.lit(days))
    known = F.when(F.col("forecast_time") > F.col("run_timestamp"), BEFORE).otherwise(AFTER)
    past = sums.filter(F.col("forecast_time") <= leaves).select("horizon_hours", F.inline(F.array(
        F.struct(F.greatest("forecast_time", "run_timestamp").alias("at"), known.alias("turn"), "n", "squared"),
        F.struct(leaves.alias("at"), F.lit(AFTER).alias("turn"), (-F.col("n")).alias("n"), (-F.col("squared")).alias("squared")))))
    horizons = [r[0] for r in forecasts.select("horizon_hours").distinct().collect()]
    runs = forecasts.select(F.col("run_timestamp").alias("at")).distinct().select(
        "at", F.lit(RUN).alias("turn"), F.explode(F.lit(horizons).cast("array<bigint>")).alias("horizon_hours"))
    so_far = Window.partitionBy("horizon_hours").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = runs.unionByName(past, allowMissingColumns=True).select(
        "at", "turn", "horizon_hours", F.sum("n").over(so_far).alias("n"), F.sum("squared").over(so_far).alias("squared"))
    return summed.filter((F.col("turn") == RUN) & (F.col("n") > 0)).groupBy(F.col("at").alias("run_timestamp")).agg(
        F.map_from_entries(F.collect_list(F.struct("horizon_hours", F.col("squared").cast("double") / F.col("n")))).alias("mse"))


def blended_forecast(forecasts: DataFrame, truth: DataFrame, days: int = 30) -> DataFrame:
    """For every run, time and point: the mean of all forecasts made up to that run, and their spread.

    Each forecast weighs 1 / the recent mean squared error of its horizon; all weigh the same if that is
    missing or 0 for any of them. The spread is their standard deviation without weights. Repeated rows
    count once. A group holds the few runs that reach one hour at one point, whatever the size of the table.
    """
    by_time = forecasts.groupBy("forecast_time", "lat", "lon").agg(
        F.collect_set(F.struct("run_timestamp", "horizon_hours", "predicted_temp")).alias("every"))
    runs = F.explode(F.array_distinct(F.col("every")["run_timestamp"])).alias("run_timestamp")
    # One short map for each run: sent to every task, so the forecasts stay where they were grouped.
    rows = by_time.select("forecast_time", "lat", "lon", "every", runs).join(
        F.broadcast(recent_errors(forecasts, truth, days)), "run_timestamp", "left")
    rows = rows.withColumn("members", F.filter("every", lambda m: m["run_timestamp"] <= F.col("run_timestamp")))
    rows = rows.select("run_timestamp", "forecast_time", "lat", "lon", F.col("members")["predicted_temp"].alias("temps"),
                       F.transform("members", lambda m: F.try_divide(F.lit(1.0), F.col("mse")[m["horizon_hours"]])).alias("weights"))
    alike = F.exists("weights", lambda w: w.isNull())
    rows = rows.withColumn("weights", F.when(alike, F.transform("weights", lambda w: F.lit(1.0))).otherwise(F.col("weights")))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    n = F.size("temps")
    blended = total(F.zip_with("temps", "weights", lambda t, w: t * w)) / total(F.col("weights"))
    rows = rows.withColumns({"blended": blended, "mean": total(F.col("temps")) / n})
    # Rounding must not carry the mean of equal forecasts past them.
    within = F.greatest(F.array_min("temps"), F.least(F.array_max("temps"), F.col("blended")))
    spread = F.sqrt(total(F.transform("temps", lambda t: (t - F.col("mean")) * (t - F.col("mean")))) / n)
    return rows.select("run_timestamp", "forecast_time", "lat", "lon", n.cast("bigint").alias("n_members"),
                       within.alias("blended_temp"), spread.alias("spread"))
