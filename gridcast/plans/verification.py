"""Verification jobs over the stored forecasts and ground truth of a data folder.

Periods default to the data: runs from 00:00 of the second day to 00:00 of the last day, so both
inclusive bounds fall on stored backtest runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import matching, metrics
from gridcast.operators.areas import frost_areas as areas_below
from gridcast.operators.blending import blended_forecast as blended
from gridcast.operators.correction import bias_correction as corrected
from gridcast.operators.frosts import frost_warnings as warnings_of_frosts
from gridcast.plans import params
from gridcast.sources.tables import read_table
from gridcast.plans.job import job


def _ft(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "forecasts"), read_table(spark, folder, "observed_temps")


@job
def period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and count per horizon and overall for runs in the default period."""
    f, t = _ft(spark, folder)
    start, end = params.inner_days(f, "run_timestamp")
    return metrics.period_metrics(f, t, start, end)


@job
def match_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored forecast paired with truth at the same hour and two-decimal position."""
    f, t = _ft(spark, folder)
    return matching.match_grid(f, t)


@job
def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and pair count over all grid-matched pairs of all stored runs."""
    f, t = _ft(spark, folder)
    return metrics.error_metrics(matching.match_grid(f, t))


@job
def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics by month of the forecast time and horizon, with month totals, for the default period."""
    f, t = _ft(spark, folder)
    start, end = params.inner_days(f, "run_timestamp")
    return metrics.monthly_metrics(f, t, start, end)


@job
def month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Worst and best month by RMSE in the default period, and the relative improvement."""
    f, t = _ft(spark, folder)
    start, end = params.inner_days(f, "run_timestamp")
    return metrics.month_ranking(metrics.monthly_metrics(f, t, start, end))


@job
def trailing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30-day metrics at every 00:00 UTC from the first run day to the day after the last."""
    f, t = _ft(spark, folder)
    first, last = params.first_last_days(f, "run_timestamp")
    return metrics.trailing_metrics(f, t, metrics.daily_as_of(spark, first, last))


@job
def bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored forecast corrected by the mean error of its point and horizon over the 30 days before."""
    return corrected(*_ft(spark, folder))


@job
def frost_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Connected areas of grid nodes forecast at 0 °C or less, for every run and forecast time."""
    return areas_below(read_table(spark, folder, "forecasts"), read_table(spark, folder, "grid_nodes"),
                       read_table(spark, folder, "grid_edges"))


@job
def frost_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """How long before each observed frost the stored forecasts warned of it."""
    return warnings_of_frosts(*_ft(spark, folder))


@job
def blended_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """All runs' forecasts for the same time and point as one, weighted by the errors of the 30 days before."""
    return blended(*_ft(spark, folder))


@job
def match_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored forecast with its closest truth within 5 km (box in degrees)."""
    f, t = _ft(spark, folder)
    return matching.match_nearest(f, t, 5.0)


@job
def nearest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-horizon and overall metrics over nearest-truth matches."""
    f, t = _ft(spark, folder)
    return metrics.nearest_metrics(f, t, 5.0)


@job
def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-match metrics for the whole input and per UTC date of the forecast time."""
    f, t = _ft(spark, folder)
    return metrics.daily_metrics(f, t, 5.0)


@job
def error_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the absolute error per horizon and overall."""
    f, t = _ft(spark, folder)
    return metrics.error_percentiles(matching.match_grid(f, t))


@job
def persistence_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Model RMSE against a persistence forecast from the observed base hour, per horizon."""
    f, t = _ft(spark, folder)
    return metrics.persistence_skill(f, t, read_table(spark, folder, "grid_obs"))


@job
def truth_for_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Truth covering the forecasts of runs in the default period."""
    f = read_table(spark, folder, "forecasts")
    start, end = params.inner_days(f, "run_timestamp")
    return matching.truth_for_predictions(f, read_table(spark, folder, "grid_obs"), start, end)


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views by name.
# Coordinates are rounded as decimals so that ties go away from zero, as in Spark's round.
GRID_PAIRS_SQL = """
SELECT f.run_timestamp, f.forecast_time, f.horizon_hours, f.lat, f.lon, f.predicted_temp,
       t.actual_temp, t.lat AS truth_lat, t.lon AS truth_lon
FROM forecasts f JOIN observed_temps t
  ON f.forecast_time = t."timestamp"
 AND round(CAST(f.lat AS DECIMAL(18, 6)), 2) = round(CAST(t.lat AS DECIMAL(18, 6)), 2)
 AND round(CAST(f.lon AS DECIMAL(18, 6)), 2) = round(CAST(t.lon AS DECIMAL(18, 6)), 2)
WHERE t.actual_temp IS NOT NULL
"""

INNER_DAYS_SQL = """
SELECT date_trunc('day', min(run_timestamp)) + INTERVAL 1 DAY AS s, date_trunc('day', max(run_timestamp)) AS e
FROM forecasts
"""

MATCH_GRID_SQL = GRID_PAIRS_SQL

ERROR_METRICS_SQL = f"""
SELECT sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(e) AS sample_count
FROM (SELECT predicted_temp - actual_temp AS e FROM ({GRID_PAIRS_SQL}))
"""

PERIOD_METRICS_SQL = f"""
WITH p AS ({INNER_DAYS_SQL}),
pairs AS (SELECT horizon_hours, predicted_temp - actual_temp AS e FROM ({GRID_PAIRS_SQL}) g, p
          WHERE g.run_timestamp >= p.s AND g.run_timestamp <= p.e)
SELECT horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY horizon_hours
UNION ALL
SELECT NULL, sqrt(avg(e * e)), avg(abs(e)), count(e) FROM pairs
"""

MONTHLY_METRICS_SQL = f"""
WITH p AS ({INNER_DAYS_SQL}),
pairs AS (SELECT strftime(forecast_time, '%Y-%m') AS month, horizon_hours, predicted_temp - actual_temp AS e
          FROM ({GRID_PAIRS_SQL}) g, p
          WHERE g.run_timestamp BETWEEN p.s AND p.e AND g.forecast_time BETWEEN p.s AND p.e)
SELECT month, horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY month, horizon_hours
UNION ALL
SELECT month, NULL, sqrt(avg(e * e)), avg(abs(e)), count(*) FROM pairs GROUP BY month
"""

MONTH_RANKING_SQL = f"""
WITH m AS (SELECT month, rmse FROM ({MONTHLY_METRICS_SQL}) WHERE horizon_hours IS NULL AND rmse IS NOT NULL),
w AS (SELECT month, rmse FROM m ORDER BY rmse DESC, month ASC LIMIT 1),
b AS (SELECT month, rmse FROM m ORDER BY rmse ASC, month ASC LIMIT 1)
SELECT w.month AS worst_month, w.rmse AS worst_rmse, b.month AS best_month, b.rmse AS best_rmse,
       CASE WHEN w.rmse <> 0 THEN (w.rmse - b.rmse) / w.rmse * 100 END AS spread_pct
FROM (SELECT 1 AS one) o LEFT JOIN w ON TRUE LEFT JOIN b ON TRUE
"""

TRAILING_METRICS_SQL = f"""
WITH d AS (SELECT unnest(generate_series(date_trunc('day', min(run_timestamp)),
                                         date_trunc('day', max(run_timestamp)) + INTERVAL 1 DAY,
                                         INTERVAL 1 DAY)) AS as_of FROM forecasts),
pairs AS (SELECT d.as_of, g.horizon_hours, g.predicted_temp - g.actual_temp AS e
          FROM ({GRID_PAIRS_SQL}) g JOIN d
            ON g.run_timestamp >= d.as_of - INTERVAL 30 DAY AND g.run_timestamp <= d.as_of)
SELECT as_of, horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY as_of, horizon_hours
UNION ALL
SELECT d.as_of, NULL, sqrt(avg(e * e)), avg(abs(e)), count(e)
FROM d LEFT JOIN pairs ON d.as_of = pairs.as_of GROUP BY d.as_of
"""

NEAREST_PAIRS_SQL = """
SELECT run_timestamp, forecast_time, horizon_hours, lat, lon, predicted_temp, actual_temp, truth_lat, truth_lon
FROM (
  SELECT f.*, t.actual_temp, t.lat AS truth_lat, t.lon AS truth_lon,
         row_number() OVER (PARTITION BY f.rid
                            ORDER BY sqrt((t.lat - f.lat) * (t.lat - f.lat) + (t.lon - f.lon) * (t.lon - f.lon)),
                                     t.lat, t.lon, t.actual_temp) AS rk
  FROM (SELECT *, row_number() OVER () AS rid FROM forecasts) f
  JOIN observed_temps t
    ON t."timestamp" = f.forecast_time AND t.actual_temp IS NOT NULL
   AND abs(t.lat - f.lat) <= 5.0 / 111 AND abs(t.lon - f.lon) <= 5.0 / 78
) WHERE rk = 1
"""

MATCH_NEAREST_SQL = NEAREST_PAIRS_SQL

NEAREST_METRICS_SQL = f"""
WITH pairs AS (SELECT horizon_hours, predicted_temp - actual_temp AS e FROM ({NEAREST_PAIRS_SQL}))
SELECT horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY horizon_hours
UNION ALL
SELECT NULL, sqrt(avg(e * e)), avg(abs(e)), count(e) FROM pairs
"""

DAILY_METRICS_SQL = f"""
WITH pairs AS (SELECT CAST(forecast_time AS DATE) AS date, horizon_hours, predicted_temp - actual_temp AS e
               FROM ({NEAREST_PAIRS_SQL})),
dates AS (SELECT DISTINCT CAST(forecast_time AS DATE) AS date FROM forecasts)
SELECT date, horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY date, horizon_hours
UNION ALL
SELECT dates.date, NULL, sqrt(avg(e * e)), avg(abs(e)), count(e)
FROM dates LEFT JOIN pairs ON dates.date = pairs.date GROUP BY dates.date
UNION ALL
SELECT NULL, horizon_hours, sqrt(avg(e * e)), avg(abs(e)), count(*) FROM pairs GROUP BY horizon_hours
UNION ALL
SELECT NULL, NULL, sqrt(avg(e * e)), avg(abs(e)), count(e) FROM pairs
"""

PERSISTENCE_SKILL_SQL = f"""
WITH base AS (SELECT run_timestamp, min(forecast_time) - to_hours(CAST(min(horizon_hours) AS BIGINT)) AS base_time
              FROM forecasts GROUP BY run_timestamp),
persist AS (SELECT ts AS base_time, lat, lon,
                   avg(CASE WHEN isnan(t2m) THEN NULL ELSE t2m - 273.15 END) AS persistence
            FROM grid_obs GROUP BY ts, lat, lon),
j AS (SELECT g.horizon_hours,
             (g.predicted_temp - g.actual_temp) * (g.predicted_temp - g.actual_temp) AS sq_m,
             (p.persistence - g.actual_temp) * (p.persistence - g.actual_temp) AS sq_p
      FROM ({GRID_PAIRS_SQL}) g JOIN base b ON g.run_timestamp = b.run_timestamp
      JOIN persist p ON p.base_time = b.base_time AND p.lat = g.lat AND p.lon = g.lon
      WHERE p.persistence IS NOT NULL),
agg AS (SELECT horizon_hours, sqrt(avg(sq_m)) AS rm, sqrt(avg(sq_p)) AS rp, count(*) AS n FROM j GROUP BY horizon_hours
        UNION ALL SELECT NULL, sqrt(avg(sq_m)), sqrt(avg(sq_p)), count(sq_m) FROM j)
SELECT horizon_hours, rm AS rmse_model, rp AS rmse_persistence,
       CASE WHEN rp <> 0 THEN 1 - rm / rp END AS skill, n AS sample_count FROM agg
"""

TRUTH_FOR_PREDICTIONS_SQL = f"""
WITH p AS ({INNER_DAYS_SQL}),
b AS (SELECT min(forecast_time) AS t0, max(forecast_time) AS t1, min(lat) AS y0, max(lat) AS y1,
             min(lon) AS x0, max(lon) AS x1
      FROM forecasts, p WHERE run_timestamp >= p.s AND run_timestamp <= p.e)
SELECT DISTINCT o.ts AS "timestamp", o.lat, o.lon, CASE WHEN isnan(o.t2m) THEN NULL ELSE o.t2m - 273.15 END AS actual_temp
FROM grid_obs o, b
WHERE o.ts BETWEEN b.t0 AND b.t1 AND o.lat BETWEEN b.y0 AND b.y1 AND o.lon BETWEEN b.x0 AND b.x1
"""
