"""Connected areas of cold grid nodes, for many forecast maps at once.

The grid is cut into tiles. First each tile of each map is searched on its own, which leaves one row for
each area of a tile. Then only the areas that touch across a tile's border are joined, step by step in
Spark. So no task sees a whole map, and an area may reach across any number of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.graph import neighbour_pairs
from gridcast.session import materialize, ship_package

MAP = ["run_timestamp", "forecast_time"]


def joined_labels(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The smallest label that each label is linked to, directly or through others: ``keys, a, label``.

    ``links`` has columns ``keys, a, b`` with a > b. Links only hold within equal keys. In every step each
    label takes the lowest label next to it, which then passes it on to all it is linked to; the number
    of steps grows with the logarithm of the longest chain.
    """
    keys, before = list(keys), None
    edges = materialize(links.select(*keys, "a", "b").distinct())
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64(*keys, "a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(*keys, "a", F.col("b").alias("label"))
        before = state
        for larger in (True, False):
            sides = edges.unionByName(edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
            lowest = sides.groupBy(*keys, "a").agg(F.least("a", F.min("b")).alias("low"))
            hung = sides.join(lowest, on=[*keys, "a"])
            moved = hung.filter("b > a" if larger else "b != low").select(*keys, F.col("b").alias("a"), F.col("low").alias("b"))
            if not larger:  # the label itself hangs on the lowest one too
                moved = moved.unionByName(lowest.select(*keys, "a", F.col("low").alias("b")))
            edges = materialize(moved.filter("a != b").distinct())


CELL = ["node_id", "temp", "lat", "lon"]


def _tile_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The area of each node of a tile: the smallest node that links inside the tile lead to."""
    for batch in batches:
        areas = []
        for nodes, lower in zip(batch.column("node_id"), batch.column("lower")):
            nodes, lower = nodes.values.to_numpy(), lower.values   # ascending
            here, b = np.repeat(np.searchsorted(nodes, nodes), lower.value_lengths()), lower.flatten().to_numpy()
            there = np.minimum(np.searchsorted(nodes, b), len(nodes) - 1)
            both = nodes[there] == b
            here, there = np.concatenate([here[both], there[both]]), np.concatenate([there[both], here[both]])
            label, before = np.arange(len(nodes)), None
            while before is None or (label != before).any():
                before = label.copy()
                np.minimum.at(label, before[here], before[there])
                label = label[label]
            areas.append(nodes[label])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*MAP, *CELL)), pa.array(areas, pa.list_(pa.int64()))],
                                         [*MAP, *CELL, "area"])


def frost_areas(forecasts: DataFrame, nodes: DataFrame, edges: DataFrame, threshold: float = 0.0,
                tile_degrees: float = 1.0) -> DataFrame:
    """One row for each run, forecast time and connected area of nodes at or below ``threshold`` °C.

    A node's value is its least forecast for that time. Nodes are linked by a stored edge in either
    direction. ``area_id`` is the area's smallest node; single nodes are areas too.
    """
    ship_package(nodes.sparkSession)
    tile = F.struct(F.floor(F.col("lat") / tile_degrees).alias("y"), F.floor(F.col("lon") / tile_degrees).alias("x"))
    places = nodes.select("node_id", "lat", "lon", tile.alias("tile"))
    # The link of each pair from its larger to its smaller node, with both tiles.
    pairs = (neighbour_pairs(edges).filter("node_id > nbr").select(F.col("node_id").alias("a"), F.col("nbr").alias("b"))
             .join(places.select(F.col("node_id").alias("a"), F.col("tile").alias("tile")), on="a")
             .join(places.select(F.col("node_id").alias("b"), F.col("tile").alias("other")), on="b"))
    # Each node brings its own links, so a tile's links are only those of its cold nodes.
    inside = pairs.filter("tile = other").groupBy(F.col("a").alias("node_id"), "tile").agg(F.collect_list("b").alias("lower"))
    across = pairs.filter("tile != other").select("a", "b")
    linked = places.join(inside, on=["node_id", "tile"], how="left").withColumn(
        "lower", F.coalesce("lower", F.array().cast("array<bigint>")))
    cold = (forecasts.filter(F.col("predicted_temp") <= threshold).select(*MAP, "lat", "lon", "predicted_temp")
            .groupBy(*MAP, "lat", "lon").agg(F.min("predicted_temp").alias("temp")).join(linked, on=["lat", "lon"]))

    tiles = cold.groupBy(*MAP, "tile").agg(F.array_sort(F.collect_list(F.struct(*CELL, "lower"))).alias("cells"))
    found = tiles.select(*MAP, *[F.col("cells")[c].alias(c) for c in (*CELL, "lower")]).mapInArrow(
        _tile_areas, "run_timestamp timestamp, forecast_time timestamp, node_id array<bigint>, temp array<double>, "
        "lat array<double>, lon array<double>, area array<bigint>")
    labelled = materialize(found.select(*MAP, F.inline(F.arrays_zip("area", *CELL))))

    border = labelled.select(*MAP, "node_id", "area").join(
        across.select(F.explode(F.array("a", "b")).alias("node_id")).distinct(), on="node_id")
    sides = [border.select(*MAP, F.col("node_id").alias(c), F.col("area").alias(f"area_{c}")) for c in "ab"]
    links = (sides[0].join(across, on="a").join(sides[1], on=[*MAP, "b"])
             .select(*MAP, F.greatest("area_a", "area_b").alias("a"), F.least("area_a", "area_b").alias("b")))
    labels = joined_labels(links, MAP).withColumnRenamed("a", "area")

    def summary(df: DataFrame, label: str, count) -> DataFrame:
        return df.groupBy(*MAP, label).agg(count.alias("n_nodes"), F.min("min_temp").alias("min_temp"), *[
            end(name).alias(name) for name, end in
            (("lat_min", F.min), ("lat_max", F.max), ("lon_min", F.min), ("lon_max", F.max))])

    parts = summary(labelled.select(*MAP, "area", F.col("temp").alias("min_temp"), *[
        F.col(c).alias(f"{c}_{end}") for c in ("lat", "lon") for end in ("min", "max")]), "area", F.count("*"))
    named = parts.join(labels, on=[*MAP, "area"], how="left").withColumn("area_id", F.coalesce("label", "area"))
    return summary(named, "area_id", F.sum("n_nodes"))
