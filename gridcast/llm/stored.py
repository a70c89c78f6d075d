"""Intermediate tables of jobs that work in many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it read back.

    Unlike a checkpoint, the result carries nothing over from the plan that made it. Repeated steps
    would otherwise pass on ever longer lists of facts about their columns, and planning them would
    take longer than running them.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
