"""Append-only datasets made of committed part folders.

Each append writes a new ``part=<id>`` folder under the dataset root; Spark marks a folder with
``_SUCCESS`` only when its write job has committed. Readers take only committed part folders, so
a write that dies before or during its commit is never half visible, and a retried append does
not double rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Part folders under ``root`` whose write committed, oldest name first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("part=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().toString())
    return sorted(out)


def part_named(spark: SparkSession, root: str, once: str) -> str | None:
    """The committed part that was appended under the name ``once``, if any."""
    fs, p = _fs(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(p, f"part={once}.*/_SUCCESS")
    found = fs.globStatus(pattern) if fs.exists(p) else []
    return found[0].getPath().getParent().toString() if found else None


def append_part(df: DataFrame, root: str, partition_by: list[str] | None = None,
                compression: str = "snappy", once: str | None = None) -> str:
    """Write ``df`` as a new part folder under ``root`` and return its path.

    With ``once``, nothing is written if a part of that name has been committed before.
    """
    if once and (held := part_named(df.sparkSession, root, once)):
        return held
    path = f"{root.rstrip('/')}/part={once + '.' if once else ''}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """All committed parts read with ``schema`` (partition columns included), or None if none."""
    paths = committed_parts(spark, root)
    if not paths:
        return None
    with_part = T.StructType(list(schema.fields) + [T.StructField("part", T.StringType())])
    return spark.read.schema(with_part).option("basePath", root).parquet(*paths).drop("part")
