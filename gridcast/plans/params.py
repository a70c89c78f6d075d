"""Data-derived defaults for job parameters (period bounds, evaluation times).

Each helper runs one small aggregate and returns UTC wall-clock strings, which the operators turn
back into timestamp literals so that filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FMT = "yyyy-MM-dd HH:mm:ss"


def _fmt(c):
    return F.date_format(c, FMT)


def span(df: DataFrame, column: str) -> tuple[str | None, str | None]:
    """``(min, max)`` of a timestamp column as strings."""
    row = df.agg(_fmt(F.min(column)).alias("lo"), _fmt(F.max(column)).alias("hi")).first()
    return row["lo"], row["hi"]


def inner_days(df: DataFrame, column: str) -> tuple[str | None, str | None]:
    """From 00:00 of the day after the first value to 00:00 of the day of the last value."""
    row = df.agg(
        _fmt(F.date_trunc("day", F.min(column)) + F.make_dt_interval(F.lit(1))).alias("lo"),
        _fmt(F.date_trunc("day", F.max(column))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def day_after_last(df: DataFrame, column: str) -> str | None:
    """00:00 UTC of the day after the last value."""
    row = df.agg(_fmt(F.date_trunc("day", F.max(column)) + F.make_dt_interval(F.lit(1))).alias("d")).first()
    return row["d"]


def hour_after_last(df: DataFrame, column: str) -> str | None:
    row = df.agg(_fmt(F.date_trunc("hour", F.max(column)) + F.make_dt_interval(F.lit(0), F.lit(1))).alias("d")).first()
    return row["d"]


def first_last_days(df: DataFrame, column: str) -> tuple[str | None, str | None]:
    """00:00 UTC of the first day and of the day after the last day."""
    row = df.agg(
        _fmt(F.date_trunc("day", F.min(column))).alias("lo"),
        _fmt(F.date_trunc("day", F.max(column)) + F.make_dt_interval(F.lit(1))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def last_week(df: DataFrame, column: str) -> tuple[str | None, str | None]:
    """From 00:00 six days before the last day to 00:00 of the last day (seven midnights)."""
    row = df.agg(
        _fmt(F.date_trunc("day", F.max(column)) - F.make_dt_interval(F.lit(6))).alias("lo"),
        _fmt(F.date_trunc("day", F.max(column))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]
