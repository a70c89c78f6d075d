"""Feature, graph and window jobs over the observation grid of a data folder."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import features, graph, windows
from gridcast.operators.history import gapless_history as without_gaps
from gridcast.plans import params
from gridcast.sources.tables import read_table

FMT = "%Y-%m-%d %H:%M:%S"
from gridcast.plans.job import job


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_obs")


def _graph_inputs(spark: SparkSession, folder: str):
    return _obs(spark, folder), read_table(spark, folder, "grid_nodes"), read_table(spark, folder, "grid_edges")


@job
def region_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Observations inside the default forecast region."""
    return features.region_crop(_obs(spark, folder))


@job
def gapless_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's hourly observations, with gaps of up to six hours filled along a straight line."""
    return without_gaps(_obs(spark, folder), read_table(spark, folder, "grid_nodes"))


@job
def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features in order, temperatures in Celsius, NaN as NULL."""
    return features.select_features(_obs(spark, folder))


@job
def positional_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's position channels (coordinates scaled by 0.01)."""
    return features.positional_encoding(_obs(spark, folder).select("ts", "lat", "lon"))


@job
def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Standardisation statistics of each feature over the whole history."""
    return features.fit_scaler(features.select_features(_obs(spark, folder)))


@job
def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Observations standardised with the stored feature scaler, plus position channels."""
    return features.standardize(features.select_features(_obs(spark, folder)),
                                read_table(spark, folder, "scaler_stats"))


@job
def truth_from_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Ground-truth rows (observed 2 m temperature in Celsius) from the observations."""
    return features.truth_from_observations(_obs(spark, folder))


@job
def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value counts per hour and feature, per hour, and in total."""
    return features.missing_profile(_obs(spark, folder))


@job
def node_index(spark: SparkSession, folder: str) -> DataFrame:
    """The first hour's grid points numbered in latitude then longitude order."""
    return graph.node_index(_obs(spark, folder))


@job
def grid_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how its grid points differ from the first hour's."""
    return graph.grid_consistency(_obs(spark, folder))


@job
def radius_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour graph of the stored node list at 4 km."""
    return graph.radius_graph(read_table(spark, folder, "grid_nodes"), 4.0, False)


@job
def impute_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing cell with the value neighbour imputation gives it."""
    return graph.impute_neighbors(*_graph_inputs(spark, folder))


@job
def imputation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled cell with the neighbour values its mean came from."""
    return graph.imputation_log(*_graph_inputs(spark, folder))


@job
def graph_convolve(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised graph convolution of 2 m temperature at every hour (weight 1, bias 0)."""
    return graph.graph_convolve(*_graph_inputs(spark, folder), feature="t2m", w=1.0, b=0.0)


def _hourly_targets(spark: SparkSession, obs: DataFrame) -> DataFrame:
    lo, hi = params.span(obs, "ts")
    return windows.run_schedule(spark, lo, hi, 1).withColumnRenamed("run_time", "target")


@job
def complete_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Window completeness for every hour from the first to the last observed hour."""
    obs = _obs(spark, folder)
    return windows.complete_windows(obs, _hourly_targets(spark, obs), 24)


def backtest_schedule(spark: SparkSession, obs: DataFrame, interval_hours: int) -> DataFrame:
    """Runs from the first hour with 24 hours of history behind it to the last observed hour,
    aligned to multiples of ``interval_hours`` after midnight."""
    lo, hi = params.span(obs, "ts")
    if lo is None:
        return windows.run_schedule(spark, "1970-01-01 00:00:00", "1969-12-31 00:00:00", interval_hours)
    start = datetime.strptime(lo, FMT).replace(minute=0, second=0) + timedelta(hours=23)
    while start.hour % interval_hours:
        start += timedelta(hours=1)
    return windows.run_schedule(spark, start.strftime(FMT), hi, interval_hours)


@job
def input_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Model input windows for an hourly backtest over the whole observation history."""
    obs, nodes, edges = _graph_inputs(spark, folder)
    sched = backtest_schedule(spark, obs, 1)
    return windows.input_sequences(obs, nodes, edges, read_table(spark, folder, "scaler_stats"), sched, 24)


@job
def backtest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scoreability of an hourly backtest over the whole observation history."""
    obs, nodes, edges = _graph_inputs(spark, folder)
    return windows.backtest_report(obs, nodes, edges, backtest_schedule(spark, obs, 1), 24)


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views by name.
def _c(f: str) -> str:
    """A feature in model units: NaN to NULL, t2m and d2m in Celsius."""
    v = f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END"
    return f"({v} - 273.15)" if f in ("t2m", "d2m") else f"({v})"


_FEATURES = ["t2m", "d2m", "u10", "v10", "sp", "orog"]

REGION_CROP_SQL = "SELECT * FROM grid_obs WHERE lat BETWEEN 42 AND 45 AND lon BETWEEN -81 AND -78"

SELECT_FEATURES_SQL = "SELECT ts, lat, lon, " + ", ".join(f"{_c(f)} AS {f}" for f in _FEATURES) + " FROM grid_obs"

POSITIONAL_ENCODING_SQL = "SELECT ts, lat, lon, lat * 0.01 AS pos_lat, lon * 0.01 AS pos_lon FROM grid_obs"

FIT_SCALER_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({_c(f)}) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({_c(f)}), 0) = 0 THEN 1.0 ELSE stddev_pop({_c(f)}) END AS scale, "
    f"count({_c(f)}) AS n FROM grid_obs" for f in _FEATURES)

STANDARDIZE_SQL = "SELECT ts, lat, lon, " + ", ".join(
    f"({_c(f)} - (SELECT mean FROM scaler_stats WHERE scaler = 'feature' AND feature = '{f}')) / "
    f"(SELECT CASE WHEN scale <> 0 THEN scale END FROM scaler_stats WHERE scaler = 'feature' AND feature = '{f}') AS {f}"
    for f in _FEATURES) + ", lat * 0.01 AS pos_lat, lon * 0.01 AS pos_lon FROM grid_obs"

TRUTH_FROM_OBSERVATIONS_SQL = f"SELECT DISTINCT ts AS \"timestamp\", lat, lon, {_c('t2m')} AS actual_temp FROM grid_obs"

MISSING_PROFILE_SQL = """
WITH l AS (""" + " UNION ALL ".join(
    f"SELECT ts, '{f}' AS feature, count(*) FILTER (WHERE {f} IS NULL OR isnan({f})) AS missing FROM grid_obs GROUP BY ts"
    for f in _FEATURES) + """)
SELECT ts, feature, missing FROM l
UNION ALL SELECT ts, NULL, sum(missing)::BIGINT FROM l GROUP BY ts
UNION ALL SELECT NULL, NULL, sum(missing)::BIGINT FROM l
"""

NODE_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY lat, lon) - 1 AS node_index, lat, lon
FROM (SELECT DISTINCT lat, lon FROM grid_obs WHERE ts = (SELECT min(ts) FROM grid_obs))
"""

GRID_CONSISTENCY_SQL = """
WITH pts AS (SELECT DISTINCT ts, lat, lon FROM grid_obs),
ref AS (SELECT lat AS rlat, lon AS rlon FROM pts WHERE ts = (SELECT min(ts) FROM pts)),
pairs AS (SELECT p.ts, p.lat, p.lon, r.rlat, r.rlon FROM pts p JOIN ref r
          ON abs(p.lat - r.rlat) <= 1e-8 + 1e-5 * abs(r.rlat) AND abs(p.lon - r.rlon) <= 1e-8 + 1e-5 * abs(r.rlon)),
mp AS (SELECT ts, count(DISTINCT (lat, lon)) AS k FROM pairs GROUP BY ts),
mr AS (SELECT ts, count(DISTINCT (rlat, rlon)) AS k FROM pairs GROUP BY ts),
h AS (SELECT ts, count(*) AS n_points FROM pts GROUP BY ts)
SELECT h.ts, h.n_points, (SELECT count(*) FROM ref) - coalesce(mr.k, 0) AS n_missing,
       h.n_points - coalesce(mp.k, 0) AS n_extra,
       ((SELECT count(*) FROM ref) - coalesce(mr.k, 0) = 0 AND h.n_points - coalesce(mp.k, 0) = 0) AS consistent
FROM h LEFT JOIN mp USING (ts) LEFT JOIN mr USING (ts)
"""

# Distance for short separations on the WGS-84 ellipsoid (radii of curvature at the mid latitude).
RADIUS_GRAPH_SQL = """
WITH n AS (SELECT node_id, lat, lon FROM grid_nodes WHERE lat IS NOT NULL AND lon IS NOT NULL),
pr AS (SELECT a.node_id AS src, b.node_id AS dst, radians((a.lat + b.lat) / 2) AS mid,
              radians(b.lat - a.lat) AS dphi, radians(b.lon - a.lon) AS dlam
       FROM n a JOIN n b ON a.node_id <> b.node_id),
d AS (SELECT src, dst,
             sqrt(pow(6378.137 * (1 - 0.0066943799901413165) / pow(1 - 0.0066943799901413165 * pow(sin(mid), 2), 1.5) * dphi, 2)
                + pow(6378.137 / sqrt(1 - 0.0066943799901413165 * pow(sin(mid), 2)) * cos(mid) * dlam, 2)) AS dist_km
      FROM pr)
SELECT src, dst, dist_km, dist_km AS weight FROM d WHERE dist_km <= 4
"""

_CELLS_SQL = """
SELECT o.ts, n.node_id, avg({x}) AS x
FROM grid_obs o JOIN grid_nodes n ON o.lat = n.lat AND o.lon = n.lon
GROUP BY o.ts, n.node_id
"""

GRAPH_CONVOLVE_SQL = f"""
WITH cells AS ({_CELLS_SQL.format(x=_c('t2m'))}),
nb AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM grid_edges UNION ALL SELECT dst, src FROM grid_edges)
       WHERE a <> b),
deg AS (SELECT n.node_id, 1 + count(nb.b) AS d FROM grid_nodes n LEFT JOIN nb ON nb.a = n.node_id GROUP BY n.node_id),
links AS (SELECT a AS i, b AS j FROM nb UNION ALL SELECT node_id, node_id FROM grid_nodes),
c AS (SELECT ci.ts, l.i, cj.x / sqrt(di.d * dj.d) AS v, cj.x IS NULL AS miss
      FROM links l JOIN cells cj ON cj.node_id = l.j
      JOIN cells ci ON ci.node_id = l.i AND ci.ts = cj.ts
      JOIN deg di ON di.node_id = l.i JOIN deg dj ON dj.node_id = l.j)
SELECT ts, i AS node_id, CASE WHEN bool_or(miss) THEN NULL ELSE 0.0 + 1.0 * sum(v) END AS value
FROM c GROUP BY ts, i
"""

COMPLETE_WINDOWS_SQL = """
WITH t AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS target FROM grid_obs)
SELECT t.target, count(DISTINCT date_trunc('hour', o.ts)) AS hours_present, count(o.ts) AS n_rows,
       count(DISTINCT date_trunc('hour', o.ts)) = 24 AS complete
FROM t LEFT JOIN grid_obs o ON o.ts >= t.target - INTERVAL 23 HOUR AND o.ts <= t.target
GROUP BY t.target
"""


@job
def backtest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of scheduled backtest runs by status and failure reason."""
    obs, nodes, edges = _graph_inputs(spark, folder)
    return windows.backtest_totals(windows.backtest_report(obs, nodes, edges, backtest_schedule(spark, obs, 1), 24))
