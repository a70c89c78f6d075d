"""Spark session defaults and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "gridcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on: UTC time and AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return str(jsc_dir.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables or cut lineage need a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridcast/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``gridcast`` importable in Python workers (for the pandas stages), once per context.

    The package is zipped into the checkpoint folder and added with ``addPyFile``. When that
    folder is not on a local file system, the package is expected to be installed on the
    cluster already and nothing is shipped.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_gridcast_shipped", False):
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else (root if "://" not in root else None)
    if local is not None:
        import hashlib

        pkg = os.path.dirname(os.path.abspath(__file__))
        sources = sorted(os.path.join(base, name) for base, _, files in os.walk(pkg)
                         for name in files if name.endswith(".py"))
        digest = hashlib.sha256()
        for path in sources:
            digest.update(path[len(pkg):].encode())
            with open(path, "rb") as fh:
                digest.update(fh.read())
        target_dir = os.path.join(local, "gridcast", "pyfiles")
        os.makedirs(target_dir, exist_ok=True)
        target = os.path.join(target_dir, f"gridcast-{digest.hexdigest()[:16]}.zip")
        if not os.path.exists(target):
            staging = f"{target}.{uuid.uuid4().hex[:8]}"
            with zipfile.ZipFile(staging, "w") as zf:
                for path in sources:
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg)))
            os.replace(staging, target)
        sc.addPyFile(target)
    sc._gridcast_shipped = True


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it read back, cutting its lineage.

    Used for intermediates that several branches of a job read (per-hour cells, distinct
    point-hours, small partial-sum tables), so the large input behind them is scanned once even
    where the branches differ too much for Spark to reuse a shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
