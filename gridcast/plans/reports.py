"""Report jobs over the stored forecasts, run log and evaluation reports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import reports
from gridcast.plans import params
from gridcast.sources.tables import read_table
from gridcast.plans.job import job


def _f(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecasts")


@job
def forecast_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min, max and count of forecast values per run and horizon, and per run."""
    return reports.forecast_stats(_f(spark, folder))


@job
def horizon_series(spark: SparkSession, folder: str) -> DataFrame:
    """Regional mean forecast of every run at each horizon, stamped with its forecast time."""
    return reports.horizon_series(_f(spark, folder))


@job
def value_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven colour stops per run over its padded value range."""
    return reports.value_breaks(_f(spark, folder))


@job
def run_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: horizons, points, points unknown to the node list, rows, base time, completeness."""
    return reports.run_shape(_f(spark, folder), read_table(spark, folder, "grid_nodes"))


@job
def forecast_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and point with one column per standard horizon."""
    return reports.forecast_matrix(_f(spark, folder))


@job
def reload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs stored more than once, with row, distinct-row and copy counts."""
    return reports.reload_audit(_f(spark, folder))


@job
def latest_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time of the most recent stored run."""
    return reports.latest_run_time(_f(spark, folder))


@job
def latest_run_info(spark: SparkSession, folder: str) -> DataFrame:
    """Time, forecast span and row count of the most recent run."""
    return reports.latest_run_info(_f(spark, folder))


@job
def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """First 1,000 rows of the most recent run in forecast-time, horizon and position order."""
    return reports.latest_predictions(_f(spark, folder), 1000)


@job
def sample_node_series(spark: SparkSession, folder: str) -> DataFrame:
    """Five grid points drawn with a fixed seed, for the latest run."""
    f = _f(spark, folder)
    _, last = params.span(f, "run_timestamp")
    return reports.sample_node_series(f, read_table(spark, folder, "grid_nodes"), last, None, 5, 7)


@job
def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """First page of the newest 100 runs, newest first."""
    return reports.run_log(read_table(spark, folder, "forecast_runs"))


@job
def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored 'dynamic' report, as overall and per-horizon rows."""
    return reports.latest_metrics(read_table(spark, folder, "eval_reports"), "dynamic")


@job
def metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 stored 'static' reports, as overall and per-horizon rows."""
    return reports.metrics_history(read_table(spark, folder, "eval_reports"), "static", 100)


@job
def missing_truth_times(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast times of the 72 hours before the hour after the last run that lack truth."""
    f = _f(spark, folder)
    as_of = params.hour_after_last(f, "run_timestamp")
    return reports.missing_truth_times(f, read_table(spark, folder, "observed_temps"), as_of, 72)


@job
def truth_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many past forecast times (before the hour after the last run) have any truth."""
    f = _f(spark, folder)
    as_of = params.hour_after_last(f, "run_timestamp")
    return reports.truth_coverage(f, read_table(spark, folder, "observed_temps"), as_of)


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views by name.
FORECAST_STATS_SQL = """
SELECT run_timestamp, horizon_hours, avg(predicted_temp) AS mean, min(predicted_temp) AS min_temp,
       max(predicted_temp) AS max_temp, count(*) AS n
FROM forecasts GROUP BY run_timestamp, horizon_hours
UNION ALL
SELECT run_timestamp, NULL, avg(predicted_temp), min(predicted_temp), max(predicted_temp), count(*)
FROM forecasts GROUP BY run_timestamp
"""

HORIZON_SERIES_SQL = """
SELECT run_timestamp, horizon_hours, min(forecast_time) AS forecast_time, avg(predicted_temp) AS mean_temp,
       count(*) AS n
FROM forecasts GROUP BY run_timestamp, horizon_hours
"""

VALUE_BREAKS_SQL = """
WITH r AS (SELECT run_timestamp, min(predicted_temp) AS lo, max(predicted_temp) AS hi FROM forecasts GROUP BY run_timestamp),
p AS (SELECT run_timestamp, lo - greatest(0.15 * (hi - lo), 2.0) AS a, hi + greatest(0.15 * (hi - lo), 2.0) AS b FROM r)
SELECT run_timestamp, CAST(s AS INTEGER) AS stop, a + (b - a) * s / 10.0 AS value
FROM p, range(0, 11) t(s)
"""

RUN_SHAPE_SQL = """
WITH ph AS (SELECT run_timestamp, lat, lon, horizon_hours, count(*) AS c FROM forecasts
            GROUP BY run_timestamp, lat, lon, horizon_hours),
pts AS (SELECT run_timestamp, lat, lon, count(*) AS nh, max(c) AS mc FROM ph GROUP BY run_timestamp, lat, lon),
hz AS (SELECT run_timestamp, list_sort(list(DISTINCT horizon_hours)) AS horizons, count(DISTINCT horizon_hours) AS k,
              count(*) AS n_rows,
              min(forecast_time) - to_hours(CAST(min(horizon_hours) AS BIGINT)) AS base_time
       FROM forecasts GROUP BY run_timestamp),
unk AS (SELECT run_timestamp, count(*) AS n_points,
               count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM grid_nodes n WHERE n.lat = pts.lat AND n.lon = pts.lon))
                 AS n_unknown,
               max(mc) AS mc, min(nh) AS min_nh
        FROM pts GROUP BY run_timestamp)
SELECT hz.run_timestamp, hz.horizons, unk.n_points, unk.n_unknown, hz.n_rows, hz.base_time,
       (unk.mc = 1 AND unk.min_nh = hz.k) AS complete
FROM hz JOIN unk USING (run_timestamp)
"""

FORECAST_MATRIX_SQL = """
SELECT run_timestamp, lat, lon,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 1) AS h1,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 6) AS h6,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 12) AS h12,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 18) AS h18,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 24) AS h24,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 36) AS h36,
       avg(predicted_temp) FILTER (WHERE horizon_hours = 48) AS h48
FROM forecasts WHERE horizon_hours IN (1, 6, 12, 18, 24, 36, 48)
GROUP BY run_timestamp, lat, lon
"""

RELOAD_AUDIT_SQL = """
WITH c AS (SELECT run_timestamp, count(*) AS k FROM forecasts
           GROUP BY run_timestamp, forecast_time, horizon_hours, lat, lon, predicted_temp)
SELECT run_timestamp, sum(k)::BIGINT AS n_rows, count(*) AS n_distinct, max(k) AS max_copies,
       sum(k) > count(*) AS reloaded
FROM c GROUP BY run_timestamp
"""

LATEST_RUN_TIME_SQL = "SELECT max(run_timestamp) AS last_run FROM forecasts"

LATEST_RUN_INFO_SQL = """
SELECT run_timestamp, min(forecast_time) AS earliest_forecast, max(forecast_time) AS latest_forecast,
       count(*) AS prediction_count
FROM forecasts WHERE run_timestamp = (SELECT max(run_timestamp) FROM forecasts) GROUP BY run_timestamp
"""

LATEST_PREDICTIONS_SQL = """
SELECT run_timestamp, forecast_time, horizon_hours, lat, lon, predicted_temp
FROM forecasts WHERE run_timestamp = (SELECT max(run_timestamp) FROM forecasts)
ORDER BY forecast_time, horizon_hours, lat, lon, predicted_temp LIMIT 1000
"""

RUN_LOG_SQL = """
WITH newest AS (SELECT * FROM forecast_runs ORDER BY run_timestamp DESC LIMIT 100)
SELECT run_timestamp, status, duration_seconds, records_generated, noaa_data_timestamp, error_message,
       count(*) OVER () AS total
FROM newest ORDER BY run_timestamp DESC NULLS LAST, run_timestamp DESC LIMIT 20 OFFSET 0
"""

_REPORTS_SQL = """
WITH r AS (SELECT evaluation_date, metrics FROM eval_reports
           WHERE eval_type = '{eval_type}' AND json_valid(metrics) AND json_type(metrics) = 'OBJECT'
           ORDER BY evaluation_date DESC, metrics DESC LIMIT {limit}),
h AS (SELECT r.evaluation_date, e.key AS k, e.value AS v FROM r, json_each(r.metrics, '$.by_horizon') e)
SELECT evaluation_date, NULL::BIGINT AS horizon_hours, CAST(metrics ->> '$.overall_rmse' AS DOUBLE) AS rmse,
       CAST(metrics ->> '$.overall_mae' AS DOUBLE) AS mae, CAST(metrics ->> '$.total_samples' AS BIGINT) AS sample_count
FROM r
UNION ALL
SELECT evaluation_date, CAST(k AS BIGINT), CAST(v ->> '$.rmse' AS DOUBLE), CAST(v ->> '$.mae' AS DOUBLE),
       CAST(v ->> '$.sample_count' AS BIGINT)
FROM h
"""

LATEST_METRICS_SQL = _REPORTS_SQL.format(eval_type="dynamic", limit=1)
METRICS_HISTORY_SQL = _REPORTS_SQL.format(eval_type="static", limit=100)

_AS_OF_SQL = "(SELECT date_trunc('hour', max(run_timestamp)) + INTERVAL 1 HOUR FROM forecasts)"

MISSING_TRUTH_TIMES_SQL = f"""
SELECT DISTINCT forecast_time FROM forecasts
WHERE forecast_time >= {_AS_OF_SQL} - INTERVAL 72 HOUR AND forecast_time < {_AS_OF_SQL}
  AND forecast_time NOT IN (SELECT "timestamp" FROM observed_temps)
"""

TRUTH_COVERAGE_SQL = f"""
WITH past AS (SELECT DISTINCT forecast_time FROM forecasts WHERE forecast_time < {_AS_OF_SQL}),
tt AS (SELECT DISTINCT "timestamp" FROM observed_temps)
SELECT (SELECT count(*) FROM past) AS total_forecast_times, (SELECT min(forecast_time) FROM past) AS earliest,
       (SELECT max(forecast_time) FROM past) AS latest, (SELECT count(*) FROM tt) AS total_ground_truth,
       (SELECT count(*) FROM past WHERE forecast_time IN (SELECT "timestamp" FROM tt)) AS matched_times,
       CASE WHEN (SELECT count(*) FROM past) > 0
            THEN (SELECT count(*) FROM past WHERE forecast_time IN (SELECT "timestamp" FROM tt)) * 100.0
                 / (SELECT count(*) FROM past) ELSE 0.0 END AS coverage_pct
"""


@job
def voronoi_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells of the one-hour forecast of the latest run."""
    from gridcast.operators.voronoi import voronoi_cells as cells
    f = _f(spark, folder)
    _, last = params.span(f, "run_timestamp")
    return cells(f, last, 1)
