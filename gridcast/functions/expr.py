"""Column expressions: unit conversion, missing values, distance and error sums.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.schemas import KELVIN_OFFSET

# WGS-84 ellipsoid: equatorial radius in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ``avg``/``count`` skip it the way they skip NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def celsius(c: str | Column) -> Column:
    """Kelvin to degrees Celsius, NaN mapped to NULL."""
    return nan_to_null(c) - F.lit(KELVIN_OFFSET)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Decimal rounding with ties away from zero (Spark's ``round`` on doubles)."""
    return F.round(col(c), digits)


def hours(n: int | Column) -> Column:
    """An interval of ``n`` hours, usable in timestamp arithmetic."""
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n))


def geodesic_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Distance in km on the WGS-84 ellipsoid for short separations.

    Uses the meridional (M) and prime-vertical (N) radii of curvature at the mid latitude:
    ``hypot(M * dlat, N * cos(mid) * dlon)``. For separations of a few km this agrees with the
    ellipsoidal geodesic to well under a millimetre; it is meant for neighbour radii, not for
    continental distances.
    """
    lat1, lon1, lat2, lon2 = col(lat1), col(lon1), col(lat2), col(lon2)
    mid = F.radians((lat1 + lat2) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(mid), 2)
    m = F.lit(WGS84_A_KM * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A_KM) / F.sqrt(w)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    return F.hypot(m * dlat, n * F.cos(mid) * dlon)


def km_per_degree_lat_min() -> float:
    """Smallest length of one degree of latitude (at the equator), km."""
    return WGS84_A_KM * (1 - WGS84_E2) * math.pi / 180


def km_per_degree_lon(lat_abs_max: float) -> float:
    """Smallest length of one degree of longitude up to latitude ``lat_abs_max``, km."""
    phi = math.radians(min(abs(lat_abs_max), 90.0))
    return WGS84_A_KM / math.sqrt(1 - WGS84_E2 * math.sin(phi) ** 2) * math.cos(phi) * math.pi / 180


def metric_sums(error: Column) -> list[Column]:
    """Partial sums from which RMSE and MAE are pooled: count, sum of squares, sum of abs."""
    return [
        F.count(error).alias("n"),
        F.sum(error * error).alias("sum_sq"),
        F.sum(F.abs(error)).alias("sum_abs"),
    ]


def metric_columns(n: str = "n", sum_sq: str = "sum_sq", sum_abs: str = "sum_abs") -> list[Column]:
    """RMSE, MAE and sample count from partial sums; NULL metrics when the count is 0."""
    cnt = F.coalesce(F.col(n), F.lit(0)).cast("long")
    return [
        F.sqrt(F.try_divide(F.col(sum_sq), F.when(cnt > 0, cnt))).alias("rmse"),
        F.try_divide(F.col(sum_abs), F.when(cnt > 0, cnt)).alias("mae"),
        cnt.alias("sample_count"),
    ]


def ts_lit(value) -> Column:
    """A timestamp literal. Strings are read as UTC wall-clock time ('yyyy-MM-dd HH:mm:ss').

    Whole numbers are microseconds since 1970 (``F.unix_micros``). Fetch times from Spark in that form:
    as datetimes they turn into local time, in which the hour when clocks go back occurs twice.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value).cast("bigint"))
    return F.lit(value).cast("timestamp")
