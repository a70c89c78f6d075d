"""The live forecast stream: one run for each newly accepted hour.

Hours are accepted by the same rule as in the snapshot stream. A run sees the rows that arrive before the
first row of the next accepted hour, so it is scored when that row arrives: only then is it known what the
run could see. Rows that come later change no earlier run, but later runs use them.

All runs that a batch closes are scored in one plan. Rows are numbered by the first of those runs that
sees them. An hour to which rows were added between two runs exists in two versions; all others exist
once. Each version is prepared like an hour of its own, and each run picks its window from the versions
it could see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.features import observation_cells
from gridcast.operators.model import ModelWeights, at_places, convolved_inputs, forecast_rows, score_weeks, target_scale
from gridcast.operators.windows import BLOCK_HOURS, model_inputs
from gridcast.schemas import FEATURES, FORECASTS, OBSERVATIONS, RUN_LOG, WINDOW_HOURS
from gridcast.session import materialize
from gridcast.sources.store import Warehouse
from gridcast.streaming.common import (arrival_hours, batch_name, file_stream, hour_table, load_state, read_batches,
                                       run_stream, save_state, write_batch)
from gridcast.streaming.snapshots import advance_mark, skipped_log

SEEN = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("accepted", T.BooleanType())])
ARRIVED = T.StructType([*OBSERVATIONS.fields, T.StructField("arrival", T.LongType())])
SCORED = T.StructType([T.StructField("node_id", T.LongType()), *FORECASTS.fields])
Run = tuple[int, int | None]   # hour, and the arrival from which on it sees no more rows (None: it sees all)


def _first_seen(cutoffs: list[int]):
    """The number of the first run that sees a row, by its arrival; cutoffs ascend."""
    @F.pandas_udf("int")
    def number(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrival in batches:
            yield pd.Series(np.searchsorted(cutoffs, arrival, "right").astype("int32"))

    return number


def forecast_as_seen(obs: DataFrame, nodes: DataFrame, edges: DataFrame, scaler_stats: DataFrame,
                     weights: ModelWeights, runs: list[Run], n: int = WINDOW_HOURS) -> DataFrame:
    """Forecast rows of each run from the observations that arrived before its cutoff.

    ``obs`` has an ``arrival`` number; ``runs`` are in the order of their cutoffs. Runs whose window does
    not cover the whole grid give no rows.
    """
    spark = obs.sparkSession
    cutoffs = [cutoff for _, cutoff in runs if cutoff is not None]
    seen = obs.withColumn("version", _first_seen(cutoffs)("arrival") if cutoffs else F.lit(0))
    seen = materialize(seen.filter(F.col("version") < len(runs)).select("ts", "lat", "lon", *FEATURES, "version"))
    run_table = hour_table(spark, [(hour, i) for i, (hour, _) in enumerate(runs)], "run int").withColumnRenamed("ts", "run_time")
    back = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    window = run_table.withColumn("back", back).withColumn("ts", F.col("run_time") - F.make_dt_interval(F.lit(0), F.col("back")))
    picks = materialize(window.join(seen.select("ts", "version").distinct(), on="ts").filter("version <= run")
                        .groupBy("run", "run_time", "ts").agg(F.max("version").alias("version")))
    # Versions are told apart by microseconds, so that all work by hour treats them as hours of their own.
    own_time = F.timestamp_micros(F.unix_micros("ts") + F.col("version"))
    used = picks.select("ts", "version").distinct()
    versions = materialize(seen.withColumnRenamed("version", "from")
                           .join(F.broadcast(used), on="ts").filter(F.col("from") <= F.col("version"))  # hours x versions
                           .withColumn("ts", own_time).select("ts", "lat", "lon", *FEATURES))
    n_nodes = nodes.select("node_id").distinct().count()
    whole = (observation_cells(versions, nodes, []).groupBy("ts").agg(F.count("*").alias("cells"))
             .filter(F.col("cells") == n_nodes).select("ts"))
    complete = (picks.select("run", "run_time", own_time.alias("ts")).join(whole, on="ts")
                .groupBy("run", "run_time").agg(F.count("*").alias("hours")).filter(F.col("hours") == n))
    vectors = convolved_inputs(model_inputs(versions, nodes, edges, scaler_stats), versions, nodes, edges)
    windows = _windows(vectors, materialize(complete), used.withColumn("own", own_time), n)
    return forecast_rows(at_places(score_weeks(windows, weights, *target_scale(scaler_stats), n), nodes))


def _windows(vectors: DataFrame, runs: DataFrame, versions: DataFrame, n: int) -> DataFrame:
    """Per run and node: the n vectors up to the run's hour, each in the newest version that the run sees,
    in the columns of ``node_weeks``.

    Vectors are gathered by node and week, with an overlap of ``n - 1`` hours.
    """
    def hour_of(column: str):
        return F.expr(f"unix_timestamp({column}) div 3600")

    until = F.lead("version").over(Window.partitionBy("ts").orderBy("version"))
    spans = versions.select(F.col("own").alias("ts"), hour_of("ts").alias("hour"), F.col("version").alias("from"),
                            F.coalesce(until, F.lit(2 ** 31 - 1)).alias("until"))
    block = F.floor(F.col("hour") / BLOCK_HOURS)
    items = (vectors.join(F.broadcast(spans), on="ts")  # a row for each version of an hour
             .withColumn("block", F.explode(F.sequence(block, F.floor((F.col("hour") + (n - 1)) / BLOCK_HOURS))))
             .groupBy("node_id", "block").agg(F.array_sort(F.collect_list(F.struct("hour", "from", "until", "vec"))).alias("s")))
    due = (runs.withColumn("hour", hour_of("run_time")).withColumn("block", block)
           .groupBy("block").agg(F.collect_list(F.struct("hour", "run", "run_time")).alias("runs")))

    def cut(run):
        own = F.filter("s", lambda x: x["hour"].between(run["hour"] - (n - 1), run["hour"])
                       & (x["from"] <= run["run"]) & (x["until"] > run["run"]))
        return F.struct(run["hour"].alias("hour"), F.transform(own, lambda x: x["vec"]).alias("vecs"))

    return (items.join(F.broadcast(due), on="block")  # a run for each hour at most
            .select("node_id", "block", F.inline(F.transform("runs", cut))).filter(F.size("vecs") == n)
            .select("node_id", "block", F.sequence(F.col("hour") - (n - 1), "hour").alias("hours"),
                    F.concat(F.array_repeat(F.lit(False), n - 1), F.array(F.lit(True))).alias("runs"), "vecs"))


class LiveForecast:
    """One live stream: its inputs, its state folder ``out``, and the warehouse that its results go to."""

    def __init__(self, wh: Warehouse, nodes: DataFrame, edges: DataFrame, scaler_stats: DataFrame,
                 weights: ModelWeights, out: str, n: int = WINDOW_HOURS):
        self.wh, self.spark, self.out, self.n = wh, wh.spark, out, n
        self.model = (nodes, edges, scaler_stats, weights)

    def _close(self, runs: list[Run], number: int) -> None:
        """Score runs, store their forecasts and log them; ``number`` names the batch that closed them."""
        first = min(hour for hour, _ in runs)
        table = hour_table(self.spark, runs, "cutoff bigint")
        days = [r["day"] for r in table.select(F.explode(F.sequence(
            F.to_date(F.timestamp_micros(F.lit(first)) - F.make_dt_interval(F.lit(0), F.lit(self.n - 1))),
            F.to_date("ts"))).alias("day")).distinct().collect()]
        arrived = read_batches(self.spark, f"{self.out}/observations", ARRIVED, days=days)
        rows = materialize(forecast_as_seen(arrived, *self.model, runs, self.n))
        write_batch(rows.select(*[f.name for f in SCORED.fields]), f"{self.out}/scored", number)
        self.wh.append("forecasts", rows, ["run_timestamp", "horizon_hours"], once=batch_name(self.out, number))
        counts = rows.groupBy("run_timestamp").agg(F.count("*").alias("records"))
        scored = F.col("records").isNotNull()
        log = table.withColumnRenamed("ts", "run_timestamp").join(counts, "run_timestamp", "left").select(
            "run_timestamp", F.when(scored, "success").otherwise("error").alias("status"),
            F.lit(0.0).alias("duration_seconds"), F.coalesce("records", F.lit(0)).alias("records_generated"),
            F.col("run_timestamp").alias("noaa_data_timestamp"),
            F.when(~scored, f"no node has values for all {self.n} hours up to the run, or the grid is incomplete")
            .alias("error_message"))
        self.wh.append("forecast_runs", log, once=f"runs-{batch_name(self.out, number)}")

    def _mark(self, state: DataFrame) -> int | None:
        return state.filter("accepted").agg(F.unix_micros(F.max("ts"))).first()[0]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[f.name for f in ARRIVED.fields]), f"{self.out}/observations", batch_id, day_of="ts")
        state = load_state(self.spark, f"{self.out}/hours", SEEN, before=batch_id)
        mark = self._mark(state)
        hours = arrival_hours(batch, "arrival")
        accepted = advance_mark(hours, mark)
        open_runs = [mark] * (mark is not None) + [hour for hour, _ in accepted]
        closed = list(zip(open_runs, [first for _, first in accepted[mark is None:]]))
        if closed:
            self._close(closed, batch_id)
        taken = {hour for hour, _ in accepted}
        seen = hour_table(self.spark, [(hour, hour in taken) for hour, _ in hours], "accepted boolean")
        new = seen.join(state, on="ts", how="left_anti")
        self.wh.append("forecast_runs", skipped_log(new.filter("not accepted")), once=f"skipped-{batch_name(self.out, batch_id)}")
        save_state(materialize(state.unionByName(new)), f"{self.out}/hours", batch_id)

    def run(self, source: str, schema: T.StructType, files_per_batch: int | None = None) -> None:
        """Process what has arrived in ``source``: observations with an ``arrival`` number."""
        run_stream(file_stream(self.spark, source, schema, files_per_batch), self.process_batch, f"{self.out}/_checkpoint")

    def finish(self) -> None:
        """Score the last accepted hour too, with all rows. Call it once no more rows will arrive."""
        last = self._mark(load_state(self.spark, f"{self.out}/hours", SEEN))
        if last is not None:
            self._close([(last, None)], -1)

    def forecasts(self) -> DataFrame:
        """The forecasts of all runs scored so far, with their node."""
        return read_batches(self.spark, f"{self.out}/scored", SCORED).select(
            "run_timestamp", "node_id", "forecast_time", "horizon_hours", "lat", "lon", "predicted_temp")
