"""Verification metrics: RMSE, MAE and counts at several levels, pooled from partial sums.

Each metric is computed by aggregating partial sums ``(n, sum of e^2, sum of |e|)`` at the finest
level; coarser rows (all horizons, a whole month) are re-aggregated from that small table, so the
large pair set is shuffled once. The overall row always exists, with count 0 and NULL metrics when
nothing matched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expr import hours, metric_columns, metric_sums
from gridcast.operators.matching import match_grid, match_nearest, runs_between
from gridcast.session import materialize

METRIC_COLS = ["rmse", "mae", "sample_count"]
# A time bound: 'yyyy-MM-dd HH:mm:ss' (UTC), microseconds since 1970, a datetime, a timestamp Column, or None for open.
TimeLike = str | int | datetime | Column | None


def pair_error(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("_e", F.col("predicted_temp") - F.col("actual_temp"))


def partial_sums(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pair_error(pairs).groupBy(*keys).agg(*metric_sums(F.col("_e")))


def reaggregate(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = [F.sum("n").alias("n"), F.sum("sum_sq").alias("sum_sq"), F.sum("sum_abs").alias("sum_abs")]
    return sums.groupBy(*keys).agg(*agg) if keys else sums.agg(*agg)


def with_metrics(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.select(*keys, *metric_columns())


def error_metrics(pairs: DataFrame) -> DataFrame:
    """One row: RMSE and MAE of ``predicted_temp - actual_temp`` and the pair count."""
    return with_metrics(reaggregate(partial_sums(pairs, []), []), [])


def horizon_metrics(pairs: DataFrame) -> DataFrame:
    """Per-horizon rows plus an overall row (``horizon_hours`` NULL) that always exists."""
    by_h = materialize(partial_sums(pairs, ["horizon_hours"]))
    overall = reaggregate(by_h, []).withColumn("horizon_hours", F.lit(None).cast("long"))
    out = by_h.unionByName(overall)
    return with_metrics(out, ["horizon_hours"])


def period_metrics(forecasts: DataFrame, truth: DataFrame, start: TimeLike,
                   end: TimeLike) -> DataFrame:
    """Metrics by horizon and overall for runs with ``start <= run_timestamp <= end``.

    Only the run time is filtered; forecast times may lie after ``end``. Truth is read for the span of
    those forecast times.
    """
    runs = runs_between(forecasts, start, end)
    first, last = runs.agg(F.unix_micros(F.min("forecast_time")), F.unix_micros(F.max("forecast_time"))).first()
    return horizon_metrics(match_grid(runs, runs_between(truth, first, last, "timestamp")))


def monthly_metrics(forecasts: DataFrame, truth: DataFrame, start: TimeLike,
                    end: TimeLike) -> DataFrame:
    """Metrics per month of the forecast time and horizon, with month totals (horizon NULL).

    Both the run time and the forecast time must lie in ``[start, end]``. The truth scan is
    bounded to the same span so its partitions are pruned.
    """
    f = runs_between(runs_between(forecasts, start, end), start, end, "forecast_time")
    t = runs_between(truth, start, end, "timestamp")
    pairs = match_grid(f, t).withColumn("month", F.date_format("forecast_time", "yyyy-MM"))
    by_mh = materialize(partial_sums(pairs, ["month", "horizon_hours"]))
    by_m = reaggregate(by_mh, ["month"]).withColumn("horizon_hours", F.lit(None).cast("long"))
    return with_metrics(by_mh.unionByName(by_m), ["month", "horizon_hours"])


def month_ranking(monthly: DataFrame) -> DataFrame:
    """Worst and best month by RMSE (ties to the earlier month) and the relative spread in %."""
    months = monthly.filter(F.col("horizon_hours").isNull() & F.col("rmse").isNotNull())
    row = months.agg(
        F.min_by(F.struct("month", "rmse"), F.struct(-F.col("rmse"), F.col("month"))).alias("w"),
        F.min_by(F.struct("month", "rmse"), F.struct(F.col("rmse"), F.col("month"))).alias("b"),
    )
    return row.select(
        F.col("w.month").alias("worst_month"), F.col("w.rmse").alias("worst_rmse"),
        F.col("b.month").alias("best_month"), F.col("b.rmse").alias("best_rmse"),
        (F.try_divide(F.col("w.rmse") - F.col("b.rmse"), F.when(F.col("w.rmse") != 0, F.col("w.rmse")))
         * F.lit(100.0)).alias("spread_pct"),
    )


def run_sums(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """Partial sums per ``(run_timestamp, horizon_hours)`` over grid-matched pairs."""
    return partial_sums(match_grid(forecasts, truth), ["run_timestamp", "horizon_hours"])


def trailing_from_run_sums(sums: DataFrame, as_of: DataFrame, window_days: int = 30) -> DataFrame:
    """Period metrics over ``[as_of - window, as_of]`` for every ``as_of`` row, from per-run sums.

    The range join is written as an equi-join on the UTC day: each run is offered to the
    ``window_days + 2`` evaluation days that could contain it, then the exact bounds are applied.
    """
    spread = F.sequence(F.lit(0), F.lit(window_days + 1))
    runs = (sums.withColumn("_k", F.explode(spread))
            .withColumn("_day", F.date_add(F.to_date("run_timestamp"), F.col("_k"))))
    targets = as_of.select("as_of").distinct().withColumn("_day", F.to_date("as_of"))
    joined = runs.join(targets, on="_day", how="inner").filter(
        (F.col("run_timestamp") <= F.col("as_of"))
        & (F.col("run_timestamp") >= F.col("as_of") - F.make_dt_interval(F.lit(window_days))))
    by_h = reaggregate(joined, ["as_of", "horizon_hours"])
    overall = targets.select("as_of").join(reaggregate(by_h, ["as_of"]), on="as_of", how="left") \
        .withColumn("horizon_hours", F.lit(None).cast("long"))
    return with_metrics(by_h.unionByName(overall), ["as_of", "horizon_hours"])


def trailing_metrics(forecasts: DataFrame, truth: DataFrame, as_of: DataFrame,
                     window_days: int = 30) -> DataFrame:
    """Period metrics over the trailing window before each ``as_of`` (a one-column DataFrame)."""
    return trailing_from_run_sums(materialize(run_sums(forecasts, truth)), as_of, window_days)


def as_of_frame(spark: SparkSession, times: Sequence[datetime]) -> DataFrame:
    schema = T.StructType([T.StructField("as_of", T.TimestampType())])
    return spark.createDataFrame([(t,) for t in times], schema)


def daily_as_of(spark: SparkSession, first: datetime, last: datetime) -> DataFrame:
    """Every 00:00 UTC from ``first`` to ``last`` inclusive, as an ``as_of`` column."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"),
        F.make_dt_interval(F.lit(1)))).alias("as_of"))


def nearest_metrics(forecasts: DataFrame, truth: DataFrame, tolerance_km: float = 5.0) -> DataFrame:
    """Per-horizon and overall metrics over nearest-point matches."""
    return horizon_metrics(match_nearest(forecasts, truth, tolerance_km))


def daily_metrics(forecasts: DataFrame, truth: DataFrame, tolerance_km: float = 5.0) -> DataFrame:
    """Nearest-match metrics for the whole input and per UTC date of the forecast time.

    Rows: ``(NULL, NULL)`` overall, ``(NULL, h)`` per horizon, ``(date, NULL)`` for every date
    with forecasts (count 0 when none matched) and ``(date, h)`` where there are matches.
    """
    pairs = match_nearest(forecasts, truth, tolerance_km).withColumn("date", F.to_date("forecast_time"))
    by_dh = materialize(partial_sums(pairs, ["date", "horizon_hours"]))
    dates = forecasts.select(F.to_date("forecast_time").alias("date")).distinct()
    by_d = dates.join(reaggregate(by_dh, ["date"]), on="date", how="left")
    by_h = reaggregate(by_dh, ["horizon_hours"]).withColumn("date", F.lit(None).cast("date"))
    total = reaggregate(by_dh, []).withColumns(
        {"date": F.lit(None).cast("date"), "horizon_hours": F.lit(None).cast("long")})
    out = (by_dh.unionByName(by_d.withColumn("horizon_hours", F.lit(None).cast("long")))
           .unionByName(by_h).unionByName(total))
    return with_metrics(out, ["date", "horizon_hours"])


def error_percentiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of the absolute error per horizon and over all pairs.

    ``percentile_approx`` keeps a bounded-size quantile summary per group (rank error at most
    ``n / accuracy``) and returns actual values of the group; the count is exact.
    """
    a = pairs.select("horizon_hours", F.abs(F.col("predicted_temp") - F.col("actual_temp")).alias("a"))
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy)
    out = a.rollup("horizon_hours").agg(F.count("a").alias("n"), q.alias("_q"))
    return out.select("horizon_hours", F.col("n").cast("long").alias("n"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def run_base_times(forecasts: DataFrame) -> DataFrame:
    """Per run: the base hour the forecast started from, ``min(forecast_time) - min(horizon)``."""
    return forecasts.groupBy("run_timestamp").agg(
        (F.min("forecast_time") - hours(F.min("horizon_hours").cast("int"))).alias("base_time"))


def persistence_skill(forecasts: DataFrame, truth: DataFrame, obs: DataFrame) -> DataFrame:
    """Model RMSE against a persistence forecast (the observed °C at the run's base hour).

    ``skill = 1 - rmse_model / rmse_persistence``. Pairs without an observation at the base hour
    and exact point are dropped.
    """
    base_times = materialize(run_base_times(forecasts))  # one short row per run
    pairs = match_grid(forecasts, truth).join(F.broadcast(base_times), on="run_timestamp")
    persist = (obs.join(F.broadcast(base_times), F.col("ts") == F.col("base_time"), "left_semi")
               .select(F.col("ts").alias("base_time"), "lat", "lon",
                          (F.when(F.isnan("t2m"), None).otherwise(F.col("t2m")) - F.lit(273.15)).alias("p"))
               .groupBy("base_time", "lat", "lon").agg(F.avg("p").alias("persistence"))
               .filter(F.col("persistence").isNotNull()))
    joined = pairs.join(persist, on=["base_time", "lat", "lon"], how="inner").select(
        "horizon_hours",
        ((F.col("predicted_temp") - F.col("actual_temp")) ** 2).alias("sq_m"),
        ((F.col("persistence") - F.col("actual_temp")) ** 2).alias("sq_p"))
    by_h = materialize(joined.groupBy("horizon_hours").agg(
        F.count("*").alias("n"), F.sum("sq_m").alias("sq_m"), F.sum("sq_p").alias("sq_p")))
    overall = by_h.agg(F.sum("n").alias("n"), F.sum("sq_m").alias("sq_m"), F.sum("sq_p").alias("sq_p")) \
        .withColumn("horizon_hours", F.lit(None).cast("long"))
    both = by_h.unionByName(overall)
    cnt = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    rm = F.sqrt(F.try_divide(F.col("sq_m"), F.when(cnt > 0, cnt)))
    rp = F.sqrt(F.try_divide(F.col("sq_p"), F.when(cnt > 0, cnt)))
    return both.select(
        "horizon_hours", rm.alias("rmse_model"), rp.alias("rmse_persistence"),
        (F.lit(1.0) - F.try_divide(rm, F.when(rp != 0, rp))).alias("skill"), cnt.alias("sample_count"))
