"""Decode hourly grid files into observation rows on the executors.

Files are listed with Spark's ``binaryFile`` source. Keys that are not analysis files, or
whose hour cannot be parsed, are dropped from the listing before any content is read. Each
remaining file is decoded inside ``mapInPandas`` by a caller-supplied decoder and cropped to
the region in the same task, so only rows of the region leave the executor. A file that fails
to decode is skipped (and reported by ``ingest_report``); a variable missing from a file is
all missing.

A decoder takes the file's bytes and returns a mapping with ``lat`` and ``lon`` arrays and one
array per variable it found, all of the same shape.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expr import nan_to_null
from gridcast.schemas import FEATURES, OBSERVATIONS, REGION
from gridcast.session import materialize, ship_package
from gridcast.sources.listing import ANALYSIS_MARKER, DATE_PATTERN, HOUR_PATTERN

Decoder = Callable[[bytes], Mapping[str, np.ndarray]]


def npz_decoder(content: bytes) -> Mapping[str, np.ndarray]:
    """Decoder for ``.npz`` grids (``lat``, ``lon`` and variables as arrays)."""
    with np.load(io.BytesIO(content)) as z:
        return {k: z[k] for k in z.files}


def list_grid_files(spark: SparkSession, path_glob: str, suffix: str = ".grb2_wexp") -> DataFrame:
    """Analysis files under ``path_glob`` with the hour each holds (content not yet read)."""
    files = spark.read.format("binaryFile").load(path_glob)
    date = F.regexp_extract("path", DATE_PATTERN, 1)
    hour = F.regexp_extract("path", HOUR_PATTERN, 1)
    data_time = F.when((date != "") & (hour != ""), F.try_to_timestamp(F.concat(date, hour), F.lit("yyyyMMddHH")))
    return (files.filter(F.col("path").endswith(suffix) & F.col("path").contains(ANALYSIS_MARKER))
            .withColumn("data_time", data_time).filter(F.col("data_time").isNotNull()))


DECODED = T.StructType(list(OBSERVATIONS.fields) + [T.StructField("path", T.StringType()),
                                                     T.StructField("error", T.StringType())])


def _decode(batches: Iterator[pd.DataFrame], decoder: Decoder, region: Mapping[str, float],
            features: Sequence[str]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DECODED.fields]
    for pdf in batches:
        for path, ts, content in zip(pdf["path"], pdf["data_time"], pdf["content"]):
            try:
                grid = decoder(bytes(content))
                lat = np.asarray(grid["lat"], dtype=float).ravel()
                lon = np.asarray(grid["lon"], dtype=float).ravel()
                keep = ((lat >= region["lat_min"]) & (lat <= region["lat_max"])
                        & (lon >= region["lon_min"]) & (lon <= region["lon_max"]))
                out = {"ts": ts, "time": ts, "lat": lat[keep], "lon": lon[keep]}
                for f in features:
                    out[f] = (np.asarray(grid[f], dtype=float).ravel()[keep] if f in grid
                              else np.full(int(keep.sum()), np.nan))
                frame = pd.DataFrame(out)
                frame["path"], frame["error"] = path, None
            except Exception as exc:
                frame = pd.DataFrame([{"ts": ts, "time": ts, "path": path, "error": f"{type(exc).__name__}: {exc}",
                                       **{c: np.nan for c in ["lat", "lon", *features]}}])
            yield frame.reindex(columns=cols)


def decode_grid_files(files: DataFrame, decoder: Decoder = npz_decoder, region: Mapping[str, float] = REGION,
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """Decoded rows, plus one row with ``error`` set for each file that could not be decoded."""
    ship_package(files.sparkSession)
    return files.select("path", "data_time", "content").mapInPandas(
        lambda it: _decode(it, decoder, region, features), DECODED)


def grid_ingest(spark: SparkSession, path_glob: str, decoder: Decoder = npz_decoder,
                region: Mapping[str, float] = REGION, features: Sequence[str] = FEATURES,
                report: str | None = None) -> DataFrame:
    """Observation rows ``(ts, time, lat, lon, features...)`` from the analysis files under ``path_glob``.

    Missing values are null. The files that could not be decoded are written to ``report``, if given.
    """
    decoded = decode_grid_files(list_grid_files(spark, path_glob), decoder, region, features)
    if report is not None:
        decoded = materialize(decoded)
        ingest_report(decoded).write.parquet(report)
    return decoded.filter(F.col("error").isNull()).select(
        "ts", "time", "lat", "lon", *[nan_to_null(f).alias(f) for f in features])


def ingest_report(decoded: DataFrame) -> DataFrame:
    """Files that failed to decode, with the error."""
    return decoded.filter(F.col("error").isNotNull()).select("path", "ts", "error")
