"""Compare a DataFrame with DuckDB SQL over a folder of Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows(values, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=_key)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = rows(df.collect(), digits)
    want = rows(con.execute(sql).fetchall(), digits)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)}; only in Spark: {[r for r in got if r not in w][:3]}; "
            f"only in SQL: {[r for r in want if r not in g][:3]}")
