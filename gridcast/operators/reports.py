"""Reports over stored forecasts, run logs and evaluation reports.

These replace the dashboard's in-browser summaries and the service's lookup endpoints with
table-level jobs: every statistic is an aggregate over all runs at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.functions.expr import hours, ts_lit
from gridcast.schemas import FIXED_COLOUR_STOPS, HORIZONS, REPORT_JSON

FORECAST_COLS = ["run_timestamp", "forecast_time", "horizon_hours", "lat", "lon", "predicted_temp"]
BITS = 63   # bits of a bigint without its sign


def forecast_stats(forecasts: DataFrame) -> DataFrame:
    """Mean, min, max and count per run and horizon, plus per run over all horizons (horizon NULL).

    The per-run rows are re-aggregated from the per-horizon partial results, so the table is
    scanned and shuffled once.
    """
    by_h = forecasts.groupBy("run_timestamp", "horizon_hours").agg(
        F.sum("predicted_temp").alias("s"), F.count("predicted_temp").alias("c"),
        F.min("predicted_temp").alias("min_temp"), F.max("predicted_temp").alias("max_temp"),
        F.count("*").alias("n"))
    by_run = by_h.groupBy("run_timestamp").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"), F.sum("n").alias("n")
    ).withColumn("horizon_hours", F.lit(None).cast("long"))
    both = by_h.unionByName(by_run)
    return both.select("run_timestamp", "horizon_hours",
                       F.try_divide(F.col("s"), F.when(F.col("c") > 0, F.col("c"))).alias("mean"),
                       "min_temp", "max_temp", F.col("n").cast("long").alias("n"))


def horizon_series(forecasts: DataFrame) -> DataFrame:
    """Regional mean forecast per run and horizon, stamped with the group's first forecast time."""
    return forecasts.groupBy("run_timestamp", "horizon_hours").agg(
        F.min("forecast_time").alias("forecast_time"), F.avg("predicted_temp").alias("mean_temp"),
        F.count("*").alias("n"))


def value_breaks(forecasts: DataFrame, n_stops: int = 11, pad_fraction: float = 0.15,
                 min_pad: float = 2.0) -> DataFrame:
    """Evenly spaced colour stops over each run's value range padded by ``max(0.15 * range, 2)``."""
    rng = forecasts.groupBy("run_timestamp").agg(F.min("predicted_temp").alias("lo"),
                                                 F.max("predicted_temp").alias("hi"))
    pad = F.greatest(F.lit(pad_fraction) * (F.col("hi") - F.col("lo")), F.lit(min_pad))
    rng = rng.withColumns({"range_min": F.col("lo") - pad, "range_max": F.col("hi") + pad})
    last = n_stops - 1
    fixed = F.array(*[F.lit(v) for v in FIXED_COLOUR_STOPS])
    stops = rng.select("run_timestamp", "range_min", "range_max",
                       F.explode(F.sequence(F.lit(0), F.lit(last))).alias("stop"))
    value = F.when(F.col("range_min").isNull(), F.element_at(fixed, F.col("stop") + 1)).otherwise(
        F.col("range_min") + (F.col("range_max") - F.col("range_min")) * F.col("stop") / F.lit(float(last)))
    return stops.select("run_timestamp", F.col("stop").cast("int").alias("stop"), value.alias("value"))


def run_shape(forecasts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per run: sorted horizons, distinct points, points unknown to the node list, row count,
    base time and whether every point appears at every horizon exactly once.

    Each horizon of the table is a bit, so a run's point is one row with the bits of its horizons from the
    first aggregate on, not a row for each horizon. Only the distinct horizons come to the driver.
    """
    known_horizons = [r[0] for r in forecasts.select("horizon_hours").distinct().sort("horizon_hours").collect() if r[0] is not None]
    bits = [(i // BITS, 1 << i % BITS) for i in range(len(known_horizons) + 1)]   # the first one is for rows without a horizon
    words = [f"_bits{w}" for w in range(bits[-1][0] + 1)]
    place = F.coalesce(F.array_position(F.lit(known_horizons).cast("array<bigint>"), F.col("horizon_hours")), F.lit(0)).cast("int")
    per_point = forecasts.groupBy("run_timestamp", "lat", "lon").agg(
        F.count("*").alias("rows"), F.min("forecast_time").alias("ft"), F.min("horizon_hours").alias("hmin"),
        *[F.bit_or(F.get(F.lit([bit if at == w else 0 for at, bit in bits]).cast("array<bigint>"), place)).alias(word)
          for w, word in enumerate(words)])
    per_point = per_point.withColumn("nh", reduce(Column.__add__, [F.bit_count(word) for word in words]))
    known = nodes.select("lat", "lon").distinct().withColumn("_known", F.lit(True))
    per_run = per_point.join(known, on=["lat", "lon"], how="left").groupBy("run_timestamp").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        F.sum("rows").alias("n_rows"),
        F.min("ft").alias("ft"), F.min("hmin").alias("hmin"),
        F.bool_and(F.col("rows") == F.col("nh")).alias("once"), F.min("nh").alias("min_nh"),
        *[F.bit_or(word).alias(word) for word in words])
    horizons = F.array_compact(F.array(*[
        F.when(F.col(words[at]).bitwiseAND(F.lit(bit)) != 0, F.lit(h)) for (at, bit), h in zip(bits[1:], known_horizons)]))
    return per_run.withColumn("horizons", horizons.cast("array<bigint>")).select(
        "run_timestamp", "horizons", F.col("n_points").cast("long").alias("n_points"),
        F.col("n_unknown").cast("long").alias("n_unknown"), F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("ft") - hours(F.col("hmin").cast("int"))).alias("base_time"),
        (F.col("once") & (F.col("min_nh") == F.size("horizons"))).alias("complete"))


def forecast_matrix(forecasts: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per run and point with a column per horizon (mean when a cell repeats).

    A point that has only other horizons keeps its row, with nulls.
    """
    wide = (forecasts.groupBy("run_timestamp", "lat", "lon").pivot("horizon_hours", list(horizons))
            .agg(F.avg("predicted_temp")))
    return wide.select("run_timestamp", "lat", "lon", *[F.col(str(h)).alias(f"h{h}") for h in horizons])


def _near_points(forecasts: DataFrame, points: DataFrame, tol: float) -> DataFrame:
    """Pairs of forecast rows and points with ``|dlat| < tol`` and ``|dlon| < tol`` (strict).

    Forecasts lie in ``tol``-sized cells and each of the few points is put into its 3 x 3 cells.
    """
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    p = (points.withColumn("_oy", F.explode(offsets)).withColumn("_ox", F.explode(offsets))
         .withColumn("_cy", F.floor(F.col("point_lat") / tol) + F.col("_oy"))
         .withColumn("_cx", F.floor(F.col("point_lon") / tol) + F.col("_ox"))
         .drop("_oy", "_ox"))
    f = forecasts.withColumns({"_cy": F.floor(F.col("lat") / tol), "_cx": F.floor(F.col("lon") / tol)})
    return f.join(p, on=["_cy", "_cx"], how="inner").filter(
        (F.abs(F.col("lat") - F.col("point_lat")) < F.lit(tol))
        & (F.abs(F.col("lon") - F.col("point_lon")) < F.lit(tol))).drop("_cy", "_cx")


def forecast_lookup(forecasts: DataFrame, points: DataFrame, horizon: int | None = None,
                    tol: float = 0.001) -> DataFrame:
    """Forecast rows near given points (``point_id, point_lat, point_lon``), optionally one horizon."""
    if horizon is not None:
        forecasts = forecasts.filter(F.col("horizon_hours") == F.lit(horizon))
    pairs = _near_points(forecasts.select(*FORECAST_COLS), points, tol)
    return pairs.select("point_id", *FORECAST_COLS)


def point_stats(forecasts: DataFrame, run_timestamp, points: DataFrame, tol: float = 0.001) -> DataFrame:
    """Mean, min, max and count of one run's forecasts near each listed point, all horizons."""
    run = forecasts.filter(F.col("run_timestamp") == ts_lit(run_timestamp)).select("lat", "lon", "predicted_temp")
    pts = points.select("point_lat", "point_lon").distinct()
    stats = _near_points(run, pts, tol).groupBy("point_lat", "point_lon").agg(
        F.avg("predicted_temp").alias("mean"), F.min("predicted_temp").alias("min_temp"),
        F.max("predicted_temp").alias("max_temp"), F.count("*").alias("n"))
    return pts.join(stats, on=["point_lat", "point_lon"], how="left").select(
        "point_lat", "point_lon", "mean", "min_temp", "max_temp",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def sample_nodes(nodes: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """``k`` distinct nodes drawn without replacement, the same for the same seed.

    Ranks nodes by a seeded hash and keeps the top ``k`` (a distributed top-k, no full sort).
    """
    return (nodes.select("node_id", "lat", "lon").dropDuplicates(["node_id"])
            .withColumn("_h", F.xxhash64(F.lit(seed), F.col("node_id")))
            .orderBy("_h", "node_id").limit(k).drop("_h"))


def sample_node_series(forecasts: DataFrame, nodes: DataFrame, run_timestamp,
                       node_ids: Sequence[int] | None = None, k: int = 5, seed: int = 0) -> DataFrame:
    """Forecast series of chosen nodes (given ids, else ``k`` drawn at random) for one run."""
    if node_ids is not None:
        chosen = nodes.filter(F.col("node_id").isin(list(node_ids))).select("node_id", "lat", "lon")
    else:
        chosen = sample_nodes(nodes, k, seed)
    run = forecasts.filter(F.col("run_timestamp") == ts_lit(run_timestamp))
    return run.join(chosen, on=["lat", "lon"], how="inner").select(
        "node_id", "forecast_time", "horizon_hours", "predicted_temp")


def latest_run_time(forecasts: DataFrame) -> DataFrame:
    """One row: the largest ``run_timestamp`` (NULL when there are no forecasts)."""
    return forecasts.agg(F.max("run_timestamp").alias("last_run"))


def latest_run(forecasts: DataFrame) -> DataFrame:
    """Rows of the most recent run ; its time is fetched first, so the scan skips all others."""
    last = forecasts.agg(F.unix_micros(F.max("run_timestamp"))).first()[0]
    return forecasts.filter(F.col("run_timestamp") == ts_lit(last))


def latest_run_info(forecasts: DataFrame) -> DataFrame:
    """Time, forecast span and row count of the most recent run; no row when empty."""
    return latest_run(forecasts).groupBy("run_timestamp").agg(
        F.min("forecast_time").alias("earliest_forecast"), F.max("forecast_time").alias("latest_forecast"),
        F.count("*").alias("prediction_count"))


def latest_predictions(forecasts: DataFrame, limit: int = 1000) -> DataFrame:
    """First ``limit`` rows of the latest run by forecast time, horizon, position and value."""
    return (latest_run(forecasts).select(*FORECAST_COLS)
            .orderBy("forecast_time", "horizon_hours", "lat", "lon", "predicted_temp").limit(limit))


def reload_audit(forecasts: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, the largest copy count of one row, and whether it was reloaded."""
    copies = forecasts.groupBy(*FORECAST_COLS).count()
    per_run = copies.groupBy("run_timestamp").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"), F.max("count").alias("max_copies"))
    return per_run.select("run_timestamp", F.col("n_rows").cast("long").alias("n_rows"),
                          F.col("n_distinct").cast("long").alias("n_distinct"),
                          F.col("max_copies").cast("long").alias("max_copies"),
                          (F.col("n_rows") > F.col("n_distinct")).alias("reloaded"))


RUN_LOG_SORTS = ("run_timestamp", "duration_seconds", "records_generated")


def run_log(runs: DataFrame, limit: int = 100, status: str | None = None, sort_by: str = "run_timestamp",
            descending: bool = True, page_size: int = 20, page: int = 1) -> DataFrame:
    """A page of the newest ``limit`` run-log rows after a status filter, with the filtered total.

    The newest ``limit`` rows are a top-k; the page is cut from that bounded set.
    """
    if sort_by not in RUN_LOG_SORTS:
        raise ValueError(f"sort_by must be one of {RUN_LOG_SORTS}")
    newest = runs.orderBy(F.col("run_timestamp").desc()).limit(limit)
    if status is not None:
        newest = newest.filter(F.col("status") == F.lit(status))
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    counted = newest.withColumn("total", F.count("*").over(Window.partitionBy()))
    ordered = counted.orderBy(key, F.col("run_timestamp").desc()).offset((page - 1) * page_size).limit(page_size)
    return ordered.select(
        "run_timestamp", "status", "duration_seconds", "records_generated", "noaa_data_timestamp",
        "error_message", F.col("total").cast("long").alias("total"))


def parsed_reports(reports: DataFrame, eval_type: str) -> DataFrame:
    """Reports of one type whose metrics text is a JSON object, with the JSON parsed."""
    return (reports.filter(F.col("eval_type") == F.lit(eval_type))
            .filter(F.json_object_keys("metrics").isNotNull())
            .withColumn("_m", F.from_json("metrics", REPORT_JSON)))


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Each parsed report as an overall row (horizon NULL) and one row per horizon entry."""
    overall = reports.select(
        "evaluation_date", F.lit(None).cast("long").alias("horizon_hours"),
        F.col("_m.overall_rmse").alias("rmse"), F.col("_m.overall_mae").alias("mae"),
        F.col("_m.total_samples").alias("sample_count"))
    per_h = reports.select("evaluation_date", F.explode("_m.by_horizon").alias("_k", "_v")).select(
        "evaluation_date", F.col("_k").cast("long").alias("horizon_hours"),
        F.col("_v.rmse").alias("rmse"), F.col("_v.mae").alias("mae"),
        F.col("_v.sample_count").alias("sample_count"))
    return overall.unionByName(per_h)


def metrics_history(reports: DataFrame, eval_type: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` reports of a type (ties to the greater text), flattened."""
    newest = parsed_reports(reports, eval_type).orderBy(
        F.col("evaluation_date").desc(), F.col("metrics").desc()).limit(limit)
    return flatten_reports(newest)


def latest_metrics(reports: DataFrame, eval_type: str) -> DataFrame:
    """The newest report of a type, flattened; no rows when there is none."""
    return metrics_history(reports, eval_type, 1)


def missing_truth_times(forecasts: DataFrame, truth: DataFrame, as_of, lookback_hours: int = 72) -> DataFrame:
    """Distinct forecast times in ``[as_of - lookback, as_of)`` with no truth row at all.

    Both sides are reduced to distinct times inside the window before the anti-join.
    """
    lo = ts_lit(as_of) - hours(lookback_hours)
    hi = ts_lit(as_of)
    times = (forecasts.select("forecast_time")
             .filter((F.col("forecast_time") >= lo) & (F.col("forecast_time") < hi)).distinct())
    covered = (truth.select(F.col("timestamp").alias("forecast_time"))
               .filter((F.col("forecast_time") >= lo) & (F.col("forecast_time") < hi)).distinct())
    return times.join(covered, on="forecast_time", how="left_anti")


def truth_coverage(forecasts: DataFrame, truth: DataFrame, as_of) -> DataFrame:
    """How many past forecast times have any truth: counts, span and percentage.

    Distinct past forecast times (tagged with whether any truth shares the time) and distinct
    truth times are stacked and folded by one global aggregate.
    """
    past = forecasts.select("forecast_time").filter(F.col("forecast_time") < ts_lit(as_of)).distinct()
    truth_times = truth.select(F.col("timestamp").alias("forecast_time")).distinct()
    tagged_past = past.join(truth_times.withColumn("_hit", F.lit(True)), on="forecast_time", how="left") \
        .select("forecast_time", F.lit("past").alias("_kind"), F.coalesce("_hit", F.lit(False)).alias("_hit"))
    tagged_truth = truth_times.select("forecast_time", F.lit("truth").alias("_kind"), F.lit(False).alias("_hit"))
    is_past = F.col("_kind") == "past"
    row = tagged_past.unionByName(tagged_truth).agg(
        F.count_if(is_past).alias("total_forecast_times"),
        F.min(F.when(is_past, F.col("forecast_time"))).alias("earliest"),
        F.max(F.when(is_past, F.col("forecast_time"))).alias("latest"),
        F.count_if(~is_past).alias("total_ground_truth"),
        F.count_if(is_past & F.col("_hit")).alias("matched_times"))
    pct = F.when(F.col("total_forecast_times") > 0,
                 F.col("matched_times") / F.col("total_forecast_times") * F.lit(100.0)).otherwise(F.lit(0.0))
    return row.select(F.col("total_forecast_times").cast("long").alias("total_forecast_times"), "earliest", "latest",
                      F.col("total_ground_truth").cast("long").alias("total_ground_truth"),
                      F.col("matched_times").cast("long").alias("matched_times"), pct.alias("coverage_pct"))
