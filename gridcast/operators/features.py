"""Feature preparation: crop, feature selection, units, position channels and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expr import celsius, nan_to_null
from gridcast.schemas import CELSIUS_FEATURES, FEATURES, REGION


def region_crop(obs: DataFrame, lat_min: float = REGION["lat_min"], lat_max: float = REGION["lat_max"],
                lon_min: float = REGION["lon_min"], lon_max: float = REGION["lon_max"]) -> DataFrame:
    """Rows inside the box, inclusive on every side; the predicate reaches the Parquet scan."""
    return obs.filter(F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))


def select_features(obs: DataFrame, features: Sequence[str] = FEATURES, celsius_on: bool = True) -> DataFrame:
    """``ts, lat, lon`` and the chosen features in order; NaN becomes NULL, t2m/d2m in Celsius."""
    cols = [F.col("ts"), F.col("lat"), F.col("lon")]
    for f in features:
        value = celsius(f) if (celsius_on and f in CELSIUS_FEATURES) else nan_to_null(f)
        cols.append(value.alias(f))
    return obs.select(*cols)


def positional_encoding(df: DataFrame, scale: float = 0.01) -> DataFrame:
    """Append the two position channels the model reads: ``lat * 0.01`` and ``lon * 0.01``."""
    return df.withColumns({"pos_lat": F.col("lat") * F.lit(scale), "pos_lon": F.col("lon") * F.lit(scale)})


def fit_scaler(features_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per-feature mean and population standard deviation (0 becomes 1) in one pass.

    One wide aggregate over the table (partial sums on the map side), then unpivoted, so the
    scan is shared by all features.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__sd"), F.count(f).alias(f"{f}__n")]
    wide = features_df.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                 F.col(f"{f}__sd").alias("sd"), F.col(f"{f}__n").alias("n"))
        for f in features
    ]
    long = wide.select(F.inline(F.array(*rows)))
    return long.select(
        "feature", "mean",
        F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
        F.col("n").cast("long").alias("n"),
    )


def scaler_params(scaler_stats: DataFrame, scaler: str) -> dict[str, tuple[float | None, float | None]]:
    """The statistics of one scaler as ``{feature: (mean, scale)}``.

    The scaler table holds one row per model feature, so it is small by construction and is read
    to the driver to become literals in the plan.
    """
    rows = (scaler_stats.filter(F.col("scaler") == scaler)
            .groupBy("feature").agg(F.first("mean").alias("mean"), F.first("scale").alias("scale"))
            .collect())
    return {r["feature"]: (r["mean"], r["scale"]) for r in rows}


def standardize_column(c: str, params: dict[str, tuple[float | None, float | None]], feature: str | None = None):
    """``(x - mean) / scale``; NULL when the feature has no statistics or its scale is NULL or 0."""
    mean, scale = params.get(feature or c, (None, None))
    if mean is None or scale is None or scale == 0:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(float(mean))) / F.lit(float(scale))


def standardize(features_df: DataFrame, scaler_stats: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Standardise each feature with the ``feature`` scaler; position channels are appended unscaled."""
    params = scaler_params(scaler_stats, "feature")
    out = features_df.select("ts", "lat", "lon", *[standardize_column(f, params).alias(f) for f in features])
    return positional_encoding(out)


def unscale(df: DataFrame, scaler_stats: DataFrame, value_col: str = "y", target_feature: str = "t2m",
            out_col: str = "value") -> DataFrame:
    """Map standardised model output back to degrees Celsius: ``y * scale + mean`` (target scaler)."""
    params = scaler_params(scaler_stats, "target")
    if target_feature in params:
        mean, scale = params[target_feature]
    elif len(params) == 1:
        mean, scale = next(iter(params.values()))
    else:
        mean, scale = None, None
    if mean is None or scale is None:
        value = F.lit(None).cast("double")
    else:
        value = F.col(value_col) * F.lit(float(scale)) + F.lit(float(mean))
    return df.withColumn(out_col, value)


def truth_from_observations(obs: DataFrame) -> DataFrame:
    """Ground truth rows ``(timestamp, lat, lon, actual_temp °C)``; identical rows appear once."""
    return obs.select(
        F.col("ts").alias("timestamp"), "lat", "lon", celsius("t2m").alias("actual_temp"),
    ).distinct()


def observation_cells(obs: DataFrame, nodes: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per ``(ts, node_id)`` with at least one observation matched to a node by exact position.

    Each feature is the mean of its non-missing rows (NULL when none), in model units.
    """
    feats = select_features(obs, features)
    joined = feats.join(nodes.select("node_id", "lat", "lon"), on=["lat", "lon"], how="inner")
    means = [F.avg(f).alias(f) for f in features]
    return joined.groupBy("ts", "node_id").agg(*means) if means else joined.select("ts", "node_id").distinct()


def cells_long(cells: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Wide cells to ``(ts, node_id, feature, value)``."""
    return cells.unpivot(["ts", "node_id"], list(features), "feature", "value")


def missing_profile(obs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Missing (NULL or NaN) counts per hour and feature, per hour (feature NULL) and in total.

    One aggregate per hour over the wide rows; the per-hour and total rows are folded from that
    small table.
    """
    from gridcast.functions.expr import is_missing

    per_ts = obs.groupBy("ts").agg(*[F.count_if(is_missing(f)).cast("long").alias(f) for f in features])
    long = per_ts.unpivot(["ts"], list(features), "feature", "missing")
    per_hour = long.groupBy("ts").agg(F.sum("missing").alias("missing")).withColumn(
        "feature", F.lit(None).cast("string"))
    total = long.agg(F.sum("missing").alias("missing")).withColumns(
        {"ts": F.lit(None).cast("timestamp"), "feature": F.lit(None).cast("string")})
    return long.unionByName(per_hour).unionByName(total).select(
        "ts", "feature", F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"))
