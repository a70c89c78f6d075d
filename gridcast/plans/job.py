"""The ``job`` decorator for folder jobs: runs them with the session in UTC."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """All times in the tables are UTC; day and month boundaries must be computed in UTC too."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return fn(spark, folder)

    return run
