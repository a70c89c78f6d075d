"""Stored tables: forecasts, ground truth, evaluation reports and the run log.

A stored table is a list of Parquet parts read together: read-only source datasets it started
from, and folders it owns, partitioned by UTC day. Each append adds a committed part folder
(see ``gridcast.sources.parts``), so appends never rewrite existing data, a failed append is
never half visible, and day filters prune whole folders.

Deletes rewrite only the days they touch: the surviving rows of those days are written as a new
day-partitioned part and those days are excluded from the older parts, so the current version of
the table has no emptied day partitions and untouched days are not copied. Older parts are kept
on disk (as earlier versions). Each delete records the parts and excluded days that make up the table
from then on, so a warehouse opened later on the same folder sees it. A table is meant to have a
single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.schemas import EVAL_REPORTS, FORECASTS, GROUND_TRUTH, RUN_LOG
from gridcast.sources.parts import append_part, part_named, read_parts

# Table name -> (schema, time column that decides the day partition).
STORED = {
    "forecasts": (FORECASTS, "run_timestamp"),
    "observed_temps": (GROUND_TRUTH, "timestamp"),
    "eval_reports": (EVAL_REPORTS, "evaluation_date"),
    "forecast_runs": (RUN_LOG, "run_timestamp"),
}

WRITERS = 4  # tasks that write a day of a rewritten table

# What a table consists of after each delete: one row for each part.
VERSIONS = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("day_partitioned", T.BooleanType()),
    T.StructField("exclude_days", T.ArrayType(T.DateType()))])


def _on_days(day: Column, days) -> Column:
    """Whether ``day`` is one of ``days``, of which null may be one."""
    return F.coalesce(day.isin([d for d in days if d is not None]), F.lit(None in days))


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])


@dataclass(frozen=True)
class Part:
    """One Parquet dataset of a table; ``day_partitioned`` parts can skip excluded days by folder."""

    path: str
    day_partitioned: bool
    exclude_days: tuple = ()


@dataclass
class StoredTable:
    spark: SparkSession
    name: str
    folder: str
    parts: list[Part] = field(default_factory=list)

    @property
    def schema(self) -> T.StructType:
        return STORED[self.name][0]

    @property
    def day_column(self) -> str:
        return STORED[self.name][1]

    def _all_parts(self) -> list[Part]:
        own = [p for p in self.parts if p.path == self.folder]
        return self.parts + ([] if own else [Part(self.folder, True)])

    def _read_part(self, part: Part, days: list | None = None, *more: Column) -> DataFrame | None:
        cols = [f.name for f in self.schema.fields]
        if part.day_partitioned:
            df = read_parts(self.spark, part.path, _with_day(self.schema))
            if df is None:
                return None
        else:
            if not _has_data(self.spark, part.path):
                return None
            df = self.spark.read.parquet(part.path)
        day = F.col("day") if part.day_partitioned else F.to_date(self.day_column)
        if part.exclude_days:
            df = df.filter(~_on_days(day, part.exclude_days))
        if days is not None:
            df = df.filter(_on_days(day, days))
        return df.select(*cols, *more)

    def read_in_order(self) -> DataFrame:
        """All current rows with a column ``loaded``: of two rows, the one loaded later has the greater value.

        That is the order of the parts, of the files by the time of writing, and of the rows in a file. Files
        of a dataset that the table started from count in the order of their names, as copying them changes times.
        """
        file, frames = F.col("_metadata"), []
        for number, part in enumerate(self._all_parts()):
            written = file["file_modification_time"] if part.day_partitioned else F.lit(None).cast("timestamp")
            frames.append(self._read_part(part, None, F.struct(
                F.lit(number).alias("part"), written.alias("written"), file["file_path"].alias("file"),
                file["row_index"].alias("row")).alias("loaded")))
        frames = [f for f in frames if f is not None]
        empty = self.spark.createDataFrame([], self.schema).withColumn("loaded", F.lit(None))
        return reduce(DataFrame.unionByName, frames) if frames else empty

    def read(self, days: list | None = None) -> DataFrame:
        """All current rows of the table, or those of some UTC days, which prunes the folders read."""
        frames = [d for d in (self._read_part(p, days) for p in self._all_parts()) if d is not None]
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for d in frames[1:]:
            out = out.unionByName(d)
        return out

    def holds(self, once: str) -> bool:
        """Whether rows were appended under this name before."""
        return any(part_named(self.spark, p.path, once) for p in self._all_parts() if p.day_partitioned)

    def append(self, rows: DataFrame, sort_by: list[str] | None = None, once: str | None = None) -> None:
        """Append rows (cast to the table's types and column order), partitioned by day.

        With ``once``, a name for these rows, appending them again does nothing.
        """
        if once and self.holds(once):
            return
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        typed = typed.withColumn("day", F.to_date(self.day_column))
        if sort_by:
            # The day comes first: the writer needs that order and would otherwise sort anew by day alone.
            typed = typed.sortWithinPartitions("day", *sort_by)
        append_part(typed, self.folder, ["day"], once=once)

    def rewritten(self, rows: DataFrame, version_folder: str) -> "StoredTable":
        """The table with ``rows`` in the place of all it holds now.

        Own parts stay listed without their days, so that ``holds`` still knows what was appended.
        """
        days = [r[0] for r in self.read().select(F.to_date(self.day_column)).distinct().collect()]
        kept = rows.select(*self.schema.names).withColumn("day", F.to_date(self.day_column))
        append_part(kept.repartition("day", F.pmod(F.xxhash64(*self.schema.names), F.lit(WRITERS))), version_folder, ["day"])
        before = [Part(p.path, True, tuple(sorted(days, key=str))) for p in self._all_parts() if p.day_partitioned]
        return StoredTable(self.spark, self.name, version_folder, before + [Part(version_folder, True)])

    def rewrite_without(self, condition: Column, version_folder: str) -> "StoredTable":
        """Delete the rows matching ``condition``, rewriting only the days that hold such rows."""
        cond = F.coalesce(condition, F.lit(False))
        current = self.read()
        touched = [r[0] for r in current.filter(cond).select(F.to_date(self.day_column)).distinct().collect()]
        if not touched:
            return self
        survivors = current.filter(_on_days(F.to_date(self.day_column), touched) & ~cond)
        append_part(survivors.withColumn("day", F.to_date(self.day_column)), version_folder, ["day"])
        excluded = [Part(p.path, p.day_partitioned, tuple(sorted(set(p.exclude_days) | set(touched), key=str)))
                    for p in self._all_parts()]
        return StoredTable(self.spark, self.name, version_folder, excluded + [Part(version_folder, True)])


class Warehouse:
    """The stored tables of one deployment, rooted at a folder.

    ``sources`` lets a table start from existing Parquet datasets (read-only) that it is then
    layered on: reads union them with the table's own appended folder. A table that has seen a
    delete is opened as that left it, whatever ``sources`` says.
    """

    def __init__(self, spark: SparkSession, root: str, sources: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {name: self._open(name, (sources or {}).get(name)) for name in STORED}

    def _versions(self, name: str) -> list:
        """The recorded parts after the newest delete."""
        rows = read_parts(self.spark, f"{self.root}/{name}__versions", VERSIONS)
        if rows is None:
            return []
        newest = rows.agg(F.max("version")).first()[0]
        return rows.where(F.col("version") == newest).collect()

    def _open(self, name: str, source: str | None) -> StoredTable:
        rows = self._versions(name)
        if not rows:
            return StoredTable(self.spark, name, f"{self.root}/{name}", [Part(source, False)] if source else [])
        return StoredTable(self.spark, name, rows[0]["folder"],
                           [Part(r["path"], r["day_partitioned"], tuple(r["exclude_days"])) for r in rows])

    def table(self, name: str) -> StoredTable:
        return self.tables[name]

    def read(self, name: str, days: list | None = None) -> DataFrame:
        return self.tables[name].read(days)

    def append(self, name: str, rows: DataFrame, sort_by: list[str] | None = None, once: str | None = None) -> None:
        self.tables[name].append(rows, sort_by, once)

    def replace(self, name: str, condition: Column, rows: DataFrame, once: str) -> None:
        """Put ``rows`` in the place of those that match ``condition``, once."""
        if not self.tables[name].holds(once):
            self.rewrite_without(name, condition)
            self.append(name, rows, once=once)

    def rewrite_without(self, name: str, condition: Column) -> StoredTable:
        return self._change(name, lambda table, folder: table.rewrite_without(condition, folder))

    def rewrite(self, name: str, rows: DataFrame) -> StoredTable:
        """Put ``rows`` in the place of all that the table holds. Until they are written, it stays as it is."""
        return self._change(name, lambda table, folder: table.rewritten(rows, folder))

    def _change(self, name: str, change: Callable[[StoredTable, str], StoredTable]) -> StoredTable:
        old, rows = self.tables[name], self._versions(name)
        version = rows[0]["version"] + 1 if rows else 1
        new = change(old, f"{self.root}/{name}__v{version}-{uuid.uuid4().hex[:8]}")
        if new is not old:
            parts = [(version, new.folder, p.path, p.day_partitioned, list(p.exclude_days)) for p in new.parts]
            append_part(self.spark.createDataFrame(parts, VERSIONS).coalesce(1), f"{self.root}/{name}__versions")
            self.tables[name] = new
        return new
