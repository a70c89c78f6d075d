"""The hourly observation history without holes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.expr import nan_to_null, ts_lit
from gridcast.schemas import FEATURES
from gridcast.sources.listing import hour_range


def gapless_history(obs: DataFrame, nodes: DataFrame, max_gap: int = 6,
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """Every node at every hour from the first to the last observed one, with short gaps filled.

    A missing value is read off the straight line between the node's nearest earlier and later values,
    if these are at most ``max_gap`` hours apart; else it stays null. n_filled counts such values of a row.
    Repeated observations are averaged, null and NaN left out; observations off the full hour are not used.
    Without any observation there are no rows.
    """
    hourly = obs.filter(F.col("ts") == F.date_trunc("hour", "ts"))
    first, last = hourly.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    observed = hourly.groupBy("ts", "lat", "lon").agg(*[F.avg(nan_to_null(f)).alias(f) for f in features])
    places = nodes.select("node_id", "lat", "lon")
    bounds = [ts_lit(t) if t is not None else F.lit(None).cast("timestamp") for t in (first, last)]
    every = places.withColumn("ts", F.explode(hour_range(*bounds)))
    rows = every.join(observed, ["ts", "lat", "lon"], "left")

    # There is a row for every hour, so the values that a line may join are at most max_gap rows away.
    of_node = Window.partitionBy("node_id").orderBy("ts")
    before, after = of_node.rowsBetween(-max_gap, 0), of_node.rowsBetween(0, max_gap)

    def on_line(feature: str) -> Column:
        point = F.when(F.col(feature).isNotNull(), F.struct(F.unix_seconds("ts").alias("s"), F.col(feature).alias("v")))
        a, b = F.last(point, ignorenulls=True).over(before), F.first(point, ignorenulls=True).over(after)
        share = F.try_divide(F.unix_seconds("ts") - a["s"], b["s"] - a["s"])
        return F.when(b["s"] - a["s"] <= 3600 * max_gap, a["v"] + (b["v"] - a["v"]) * share)

    lines = rows.select("*", *[on_line(f).alias(f"_{f}") for f in features])
    filled = sum((F.col(f).isNull() & F.col(f"_{f}").isNotNull()).cast("bigint") for f in features)
    return lines.select("ts", "node_id", "lat", "lon", *[F.coalesce(f, f"_{f}").alias(f) for f in features],
                        filled.alias("n_filled"))
