"""Loading and purging jobs for a data folder.

Each job works on a fresh warehouse in the checkpoint folder whose tables start from the folder's
datasets (read-only), so a job's appends and deletes never touch its inputs and every run starts
from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import storage
from gridcast.plans import params
from gridcast.session import scratch_path
from gridcast.sources import csv_io, listing
from gridcast.sources.cache import observation_cache as build_cache
from gridcast.sources.store import STORED, Warehouse
from gridcast.sources.tables import read_table, table_path
from gridcast.plans.job import job
from gridcast.plans.verification import GRID_PAIRS_SQL, PERIOD_METRICS_SQL


def warehouse_over(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A new warehouse whose stored tables start from the datasets in ``folder``."""
    return Warehouse(spark, scratch_path(spark, name), {t: table_path(folder, t) for t in STORED})


@job
def export_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export every stored run as a CSV file; returns the rows per written file."""
    return csv_io.export_predictions_csv(spark, read_table(spark, folder, "forecasts"),
                                         scratch_path(spark, "csv-export"))


@job
def load_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, typed lines of the exported forecast CSV files."""
    return csv_io.load_predictions_csv(read_table(spark, folder, "forecast_csv"))


@job
def store_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported CSV lines and append runs the forecast table does not have yet."""
    wh = warehouse_over(spark, folder, "store-predictions")
    loaded = csv_io.load_predictions_csv(read_table(spark, folder, "forecast_csv"))
    return storage.store_predictions(wh, loaded)


@job
def store_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Append truth for the whole observed span, skipping keys already stored."""
    wh = warehouse_over(spark, folder, "store-truth")
    obs = read_table(spark, folder, "grid_obs")
    start, end = params.span(obs, "ts")
    return storage.store_ground_truth(wh, obs, start, end)


@job
def store_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the default period's metrics as a 'static' JSON report and return it."""
    wh = warehouse_over(spark, folder, "store-metrics")
    start, end = params.inner_days(wh.read("forecasts"), "run_timestamp")
    return storage.store_metrics(wh, start, end, end, "static")


@job
def static_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the default period; stored as a 'static' report when there are samples."""
    wh = warehouse_over(spark, folder, "static-evaluation")
    start, end = params.inner_days(wh.read("forecasts"), "run_timestamp")
    return storage.static_evaluation(wh, start, end, end)


@job
def dynamic_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30 days before 00:00 UTC of the day after the last run."""
    wh = warehouse_over(spark, folder, "dynamic-evaluation")
    as_of = params.day_after_last(wh.read("forecasts"), "run_timestamp")
    return storage.dynamic_evaluation(wh, as_of)


@job
def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One run-log entry per stored run, appended to the run log."""
    wh = warehouse_over(spark, folder, "log-runs")
    start, end = params.span(wh.read("forecasts"), "run_timestamp")
    return storage.log_runs(wh, start, end)


@job
def purge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a purge of the last seven run days would remove."""
    f = read_table(spark, folder, "forecasts")
    start, end = params.last_week(f, "run_timestamp")
    return storage.purge_preview(f, read_table(spark, folder, "observed_temps"), start, end)


@job
def purge_range(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the last seven run days of forecasts and their truth; report deleted and remaining rows."""
    wh = warehouse_over(spark, folder, "purge")
    start, end = params.last_week(wh.read("forecasts"), "run_timestamp")
    return storage.purge_range(wh, start, end, False)


@job
def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored forecasts and truth without repeated loads; report rows before and after per day."""
    return storage.compact_store(warehouse_over(spark, folder, "compact"))


@job
def backfill_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Load truth for the newest forecast times that lack it, as of the hour after the last run."""
    wh = warehouse_over(spark, folder, "backfill-truth")
    as_of = params.hour_after_last(wh.read("forecasts"), "run_timestamp")
    return storage.backfill_truth(wh, read_table(spark, folder, "grid_obs"), as_of, 72, 24, False)


@job
def observation_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cache for the first half of the observed span, then extend it to the whole span."""
    obs = read_table(spark, folder, "grid_obs")
    start, end = params.span(obs, "ts")
    mid = obs.selectExpr(f"date_format(timestamp'{start}' + (timestamp'{end}' - timestamp'{start}') / 2, "
                         "'yyyy-MM-dd HH:mm:ss') AS m").first()["m"]
    path = scratch_path(spark, "observation-cache")
    build_cache(spark, obs, path, start, mid)
    return build_cache(spark, obs, path, start, end)


@job
def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered observation rows as one table."""
    from gridcast.sources.snapshots import union_snapshots as union
    return union(spark, [table_path(folder, "grid_obs")])


@job
def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Listed keys that are hourly analysis files, with the hour each holds."""
    return listing.file_catalog(read_table(spark, folder, "grib_keys"))


@job
def recent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files for the 24 hours ending at the newest analysis hour, as of the listing's last change."""
    keys = read_table(spark, folder, "grib_keys")
    _, as_of = params.span(keys, "last_modified")
    return listing.recent_files(keys, as_of, 24, strict=True)


@job
def historical_files(spark: SparkSession, folder: str) -> DataFrame:
    """One file per hour over the whole catalogued span."""
    keys = read_table(spark, folder, "grib_keys")
    start, end = params.span(listing.file_catalog(keys), "data_time")
    return listing.historical_files(spark, keys, start, end)


@job
def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files of the CSV exports that a load sets aside, with the reason."""
    return csv_io.quarantine(read_table(spark, folder, "forecast_csv"))


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views by name.
EXPORT_PREDICTIONS_CSV_SQL = """
SELECT 'predictions_' || strftime(run_timestamp, '%Y%m%d_%H%M') || '.csv' AS file_name, count(*) AS n_rows
FROM forecasts GROUP BY 1
"""

_DECIMAL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_PARSED_LINES_SQL = f"""
WITH l AS (SELECT path, line_no, line, regexp_extract(path, '[^/]*$') AS name FROM forecast_csv),
n AS (SELECT *, CASE WHEN regexp_matches(name, '^predictions_[0-9]{{8}}_[0-9]{{4}}\\.csv$')
                     THEN try_strptime(substr(name, 13, 8) || substr(name, 22, 4), '%Y%m%d%H%M') END AS run_timestamp
      FROM l),
s AS (SELECT path, line_no, line, run_timestamp, string_split(line, ',') AS parts FROM n),
f AS (SELECT path, line_no, line, run_timestamp, len(parts) AS np, trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS b,
             trim(parts[3], ' ') AS c, trim(parts[4], ' ') AS d, trim(parts[5], ' ') AS e FROM s)
SELECT path, line_no, line, run_timestamp, try_strptime(a, '%Y-%m-%d %H:%M:%S') AS forecast_time,
       CASE WHEN regexp_matches(b, '^[+-]?[0-9]+$') THEN CAST(b AS BIGINT) END AS horizon_hours,
       TRY_CAST(c AS DOUBLE) AS lat, TRY_CAST(d AS DOUBLE) AS lon,
       CASE WHEN lower(e) = 'nan' THEN NULL ELSE TRY_CAST(e AS DOUBLE) END AS predicted_temp,
       coalesce(np = 5 AND regexp_matches(a, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                AND try_strptime(a, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_matches(b, '^[+-]?[0-9]+$')
                AND regexp_matches(c, {_DECIMAL}) AND regexp_matches(d, {_DECIMAL})
                AND (regexp_matches(e, {_DECIMAL}) OR lower(e) = 'nan'), FALSE) AS ok
FROM f
"""

LOAD_PREDICTIONS_CSV_SQL = f"""
SELECT path, run_timestamp, forecast_time, horizon_hours, lat, lon, predicted_temp
FROM ({_PARSED_LINES_SQL}) WHERE run_timestamp IS NOT NULL AND line_no > 1 AND ok
"""

CSV_QUARANTINE_SQL = f"""
SELECT path, line_no, line, 'bad_line' AS reason FROM ({_PARSED_LINES_SQL})
WHERE run_timestamp IS NOT NULL AND line_no > 1 AND NOT ok
UNION ALL
SELECT DISTINCT path, NULL::BIGINT, NULL::VARCHAR, 'bad_name' FROM ({_PARSED_LINES_SQL}) WHERE run_timestamp IS NULL
"""

STORE_PREDICTIONS_SQL = f"""
WITH loaded AS (SELECT run_timestamp, count(*) AS n FROM ({LOAD_PREDICTIONS_CSV_SQL}) WHERE predicted_temp IS NOT NULL
                GROUP BY run_timestamp)
SELECT run_timestamp, CASE WHEN run_timestamp IN (SELECT run_timestamp FROM forecasts) THEN 'skipped' ELSE 'stored' END
       AS status,
       CASE WHEN run_timestamp IN (SELECT run_timestamp FROM forecasts) THEN 0 ELSE n END AS rows_stored
FROM loaded
"""

STORE_GROUND_TRUTH_SQL = """
SELECT DISTINCT o.ts AS "timestamp", o.lat, o.lon, CASE WHEN isnan(o.t2m) THEN NULL ELSE o.t2m - 273.15 END AS actual_temp
FROM grid_obs o
WHERE NOT EXISTS (SELECT 1 FROM observed_temps t WHERE t."timestamp" = o.ts AND t.lat = o.lat AND t.lon = o.lon)
"""

STATIC_EVALUATION_SQL = PERIOD_METRICS_SQL

DYNAMIC_EVALUATION_SQL = f"""
WITH p AS (SELECT date_trunc('day', max(run_timestamp)) + INTERVAL 1 DAY - INTERVAL 30 DAY AS s,
                  date_trunc('day', max(run_timestamp)) + INTERVAL 1 DAY AS e FROM forecasts),
pairs AS (SELECT horizon_hours, predicted_temp - actual_temp AS e FROM ({GRID_PAIRS_SQL}) g, p
          WHERE g.run_timestamp >= p.s AND g.run_timestamp <= p.e)
SELECT horizon_hours, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, count(*) AS sample_count
FROM pairs GROUP BY horizon_hours
UNION ALL
SELECT NULL, sqrt(avg(e * e)), avg(abs(e)), count(e) FROM pairs
"""

_WEEK_SQL = """(SELECT date_trunc('day', max(run_timestamp)) - INTERVAL 6 DAY AS s, date_trunc('day', max(run_timestamp)) AS e
FROM forecasts)"""

PURGE_PREVIEW_SQL = f"""
SELECT (SELECT count(*) FROM forecasts, {_WEEK_SQL} p WHERE run_timestamp BETWEEN p.s AND p.e) AS predictions,
       (SELECT count(*) FROM observed_temps, {_WEEK_SQL} p
        WHERE "timestamp" >= p.s AND "timestamp" <= p.e + INTERVAL 48 HOUR) AS ground_truth
"""

PURGE_RANGE_SQL = f"""
SELECT 'forecasts' AS table_name, count(*) FILTER (WHERE run_timestamp BETWEEN p.s AND p.e) AS deleted,
       count(*) FILTER (WHERE NOT (run_timestamp BETWEEN p.s AND p.e)) AS remaining
FROM forecasts, {_WEEK_SQL} p
UNION ALL
SELECT 'observed_temps', count(*) FILTER (WHERE "timestamp" >= p.s AND "timestamp" <= p.e + INTERVAL 48 HOUR),
       count(*) FILTER (WHERE NOT ("timestamp" >= p.s AND "timestamp" <= p.e + INTERVAL 48 HOUR))
FROM observed_temps, {_WEEK_SQL} p
"""

BACKFILL_TRUTH_SQL = """
WITH a AS (SELECT date_trunc('hour', max(run_timestamp)) + INTERVAL 1 HOUR AS as_of FROM forecasts),
m AS (SELECT DISTINCT forecast_time FROM forecasts, a
      WHERE forecast_time >= a.as_of - INTERVAL 72 HOUR AND forecast_time < a.as_of
        AND forecast_time NOT IN (SELECT "timestamp" FROM observed_temps)
      ORDER BY forecast_time DESC LIMIT 24),
t AS (SELECT ts, count(*) AS n FROM (SELECT DISTINCT ts, lat, lon, CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS v
                                     FROM grid_obs) GROUP BY ts)
SELECT m.forecast_time, coalesce(t.n, 0) AS rows_stored,
       CASE WHEN coalesce(t.n, 0) > 0 THEN 'stored' ELSE 'unavailable' END AS status
FROM m LEFT JOIN t ON t.ts = m.forecast_time
"""

OBSERVATION_CACHE_SQL = """
SELECT ts, ts AS time, lat, lon, """ + ", ".join(
    f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in ["t2m", "d2m", "u10", "v10", "sp", "orog"]) + """
FROM grid_obs
"""

UNION_SNAPSHOTS_SQL = "SELECT ts, time, lat, lon, t2m, d2m, u10, v10, sp, orog FROM grid_obs"

_CATALOG_SQL = """
SELECT key, data_time, size, last_modified FROM (
  SELECT key, size, last_modified,
         CASE WHEN regexp_extract(key, 'urma2p5\\.([0-9]{8})', 1) <> '' AND regexp_extract(key, '\\.t([0-9]{2})z', 1) <> ''
              THEN try_strptime(regexp_extract(key, 'urma2p5\\.([0-9]{8})', 1) || regexp_extract(key, '\\.t([0-9]{2})z', 1),
                                '%Y%m%d%H') END AS data_time
  FROM grib_keys WHERE suffix(key, '.grb2_wexp') AND contains(key, '2dvaranl'))
WHERE data_time IS NOT NULL
"""

FILE_CATALOG_SQL = _CATALOG_SQL

RECENT_FILES_SQL = f"""
WITH c AS ({_CATALOG_SQL}),
a AS (SELECT CAST(max(last_modified) AS DATE) AS d FROM grib_keys),
l AS (SELECT max(data_time) AS latest FROM c, a WHERE CAST(data_time AS DATE) BETWEEN a.d - 2 AND a.d)
SELECT DISTINCT key, data_time, l.latest AS latest_time FROM c, l
WHERE data_time <= l.latest AND data_time > l.latest - INTERVAL 24 HOUR
"""

HISTORICAL_FILES_SQL = f"""
WITH c AS ({_CATALOG_SQL}),
h AS (SELECT unnest(generate_series(min(data_time), max(data_time), INTERVAL 1 HOUR)) AS hour FROM c),
k AS (SELECT data_time, min(key) AS key FROM c GROUP BY data_time)
SELECT h.hour, k.key, k.key IS NOT NULL AS found FROM h LEFT JOIN k ON k.data_time = h.hour
"""

