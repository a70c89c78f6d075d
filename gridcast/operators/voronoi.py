"""Planar Voronoi cells of forecast points, clipped to the region, for map display.

Each site's cell is the region rectangle cut by the perpendicular bisectors with nearby sites.
Nearby sites come from an equi-join on square buckets: a site sees every site in the 3 x 3
buckets around its own, so every site closer than the bucket side ``s`` is seen. A cell whose
farthest vertex is at distance ``R`` is final once ``2 R <= s`` (no unseen site can cut it).
Sites whose cells are not final are retried with buckets twice as large, so each round costs
nine probes per remaining site. The first bucket side follows the average site density and is
reduced until no bucket holds more than a few dozen sites, so clustered sites do not pile into
one bucket; no step pairs every site with every other one unless the buckets already span all
of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expr import ts_lit
from gridcast.schemas import REGION
from gridcast.session import ship_package

RING = T.ArrayType(T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]))
CELL_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("n_vertices", T.IntegerType()),
    T.StructField("radius", T.DoubleType()),
    T.StructField("ring", RING),
])


def clip_cell(px: float, py: float, others: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """The part of ``box`` (xmin, ymin, xmax, ymax) no farther from ``(px, py)`` than from ``others``.

    Sutherland-Hodgman clipping of the rectangle by each bisector half-plane
    ``(x - m) . (q - p) <= 0`` with ``m`` the midpoint of ``p`` and ``q``.
    """
    xmin, ymin, xmax, ymax = box
    poly = np.array([[xmin, ymin], [xmax, ymin], [xmax, ymax], [xmin, ymax]], dtype=float)
    p = np.array([px, py])
    if len(others):
        order = np.argsort(((others - p) ** 2).sum(axis=1))
        others = others[order]
    for q in others:
        if len(poly) == 0:
            break
        n = q - p
        c = float(n @ ((p + q) / 2))
        side = poly @ n - c
        out = []
        k = len(poly)
        for i in range(k):
            a, b = poly[i], poly[(i + 1) % k]
            sa, sb = side[i], side[(i + 1) % k]
            if sa <= 0:
                out.append(a)
            if (sa < 0 < sb) or (sb < 0 < sa):
                t = sa / (sa - sb)
                out.append(a + t * (b - a))
        poly = np.array(out) if out else np.zeros((0, 2))
    if len(poly):
        keep = [0] + [i for i in range(1, len(poly)) if np.abs(poly[i] - poly[i - 1]).max() > 1e-12]
        poly = poly[keep]
        if len(poly) > 1 and np.abs(poly[-1] - poly[0]).max() <= 1e-12:
            poly = poly[:-1]
    return poly


def _cells(batches: Iterator[pd.DataFrame], box: tuple[float, float, float, float]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for lat, lon, nb in zip(pdf["lat"], pdf["lon"], pdf["nbrs"]):
            others = np.array([[r["lon"], r["lat"]] for r in nb if not (r["lon"] == lon and r["lat"] == lat)],
                              dtype=float).reshape(-1, 2)
            poly = clip_cell(lon, lat, others, box)
            x, y = poly[:, 0], poly[:, 1]
            area = 0.5 * abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) if len(poly) >= 3 else 0.0
            radius = float(np.sqrt(((poly - [lon, lat]) ** 2).sum(axis=1)).max()) if len(poly) else 0.0
            rows.append((lat, lon, area, len(poly), radius, [{"lon": float(a), "lat": float(b)} for a, b in poly]))
        yield pd.DataFrame(rows, columns=["lat", "lon", "area", "n_vertices", "radius", "ring"])


def voronoi_sites(forecasts: DataFrame, run_timestamp, horizon_hours: int, region: dict = REGION) -> DataFrame:
    """Distinct points of one run and horizon inside the region, with their mean value."""
    f = forecasts.filter((F.col("run_timestamp") == ts_lit(run_timestamp)) & (F.col("horizon_hours") == horizon_hours))
    f = f.filter(F.col("lat").between(region["lat_min"], region["lat_max"])
                 & F.col("lon").between(region["lon_min"], region["lon_max"]))
    return f.groupBy("lat", "lon").agg(F.avg("predicted_temp").alias("value"),
                                       F.min("forecast_time").alias("forecast_time"))


def voronoi_cells(forecasts: DataFrame, run_timestamp, horizon_hours: int, region: dict = REGION,
                  max_per_bucket: int = 32) -> DataFrame:
    """One row per site: value, forecast time, cell area (square degrees), vertex count and ring."""
    ship_package(forecasts.sparkSession)
    sites = voronoi_sites(forecasts, run_timestamp, horizon_hours, region)
    stats = sites.agg(F.count("*").alias("n"), F.min("lat").alias("y0"), F.max("lat").alias("y1"),
                      F.min("lon").alias("x0"), F.max("lon").alias("x1")).first()
    if not stats["n"]:
        return sites.sparkSession.createDataFrame([], "lat double, lon double, value double, forecast_time timestamp, "
                                                       "area double, n_vertices int, ring array<struct<lon:double,lat:double>>")
    box = (region["lon_min"], region["lat_min"], region["lon_max"], region["lat_max"])
    extent = max(stats["x1"] - stats["x0"], stats["y1"] - stats["y0"], 1e-9)
    side = max(math.sqrt((stats["x1"] - stats["x0"] + 1e-9) * (stats["y1"] - stats["y0"] + 1e-9) / stats["n"]),
               extent / 1e6)
    points = sites.select("lat", "lon")
    for _ in range(4):
        crowd = (points.groupBy(F.floor(F.col("lon") / side), F.floor(F.col("lat") / side)).count()
                 .agg(F.max("count")).first()[0])
        if crowd <= max_per_bucket or side <= extent / 1e6:
            break
        side = max(side / math.sqrt(crowd / max_per_bucket), extent / 1e6)
    pending = points
    done = []
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    while True:
        spans_all = side > extent
        probe = (pending.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
                 .select("lat", "lon", (F.floor(F.col("lon") / side) + F.col("_dx")).alias("_nx"),
                         (F.floor(F.col("lat") / side) + F.col("_dy")).alias("_ny")))
        nb = points.select(F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
                           F.floor(F.col("lon") / side).alias("_nx"), F.floor(F.col("lat") / side).alias("_ny"))
        groups = probe.join(nb, on=["_nx", "_ny"], how="inner").groupBy("lat", "lon").agg(
            F.collect_list(F.struct(F.col("nlon").alias("lon"), F.col("nlat").alias("lat"))).alias("nbrs"))
        cells = groups.mapInPandas(lambda it, b=box: _cells(it, b), CELL_SCHEMA).checkpoint(eager=True)
        final = cells if spans_all else cells.filter(2 * F.col("radius") <= F.lit(side))
        done.append(final.drop("radius"))
        if spans_all:
            break
        pending = cells.filter(2 * F.col("radius") > F.lit(side)).select("lat", "lon")
        if pending.isEmpty():
            break
        side *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return sites.join(out, on=["lat", "lon"], how="inner").select(
        "lat", "lon", "value", "forecast_time", "area", "n_vertices", "ring")
