"""Live bar streams from arriving ticks.

- ``stream_tick_bars``: one flat bar per distinct tick.  Each micro-batch looks its tick ids
  up in the store, however long ago they were recorded.  The store is split by id range, so
  a batch reads only the ids near its own.
- ``stream_ohlcv_bars``: OHLCV bars by event time.  Each micro-batch writes partial bars
  (first and last tick keys, high, low, volume, count) under its batch id.  After each run
  the new partials are merged into the stored bars that they touch, and only these are
  written again.  So late ticks up to the watermark delay may update a bar, a replayed
  batch keeps its partials, and a run's work follows its own ticks, not the store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.parsing import as_event_time, token_of, truncate_ntz
from marketlens.operators.bars import ticks_to_flat_bars
from marketlens.sources import change_sets, sinks
from marketlens.streaming.common import (BATCH, dropped_by_watermark, file_stream, read_batches, run_available,
                                        write_batch)

FLAT_COLUMNS = ("token", "ts", "open", "high", "low", "close", "volume", "tick_id")


def _usable(ticks: DataFrame) -> DataFrame:
    return ticks.filter(F.col("price").isNotNull() & ~F.isnan("price")).withColumn("token", token_of("ticker"))


FLAT_DDL = ("token string, ts timestamp_ntz, open double, high double, low double, close double, "
            "volume double, tick_id bigint")
#: Tick ids in one range of the store.
IDS_PER_RANGE = 10_000_000


def tick_bars(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The stored flat bars, or those of micro-batches before ``before``."""
    return read_batches(spark, store, FLAT_DDL + ", id_range bigint", before)


def stream_tick_bars(spark: SparkSession, source: str, store: str, checkpoint: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    """Append a flat bar per distinct tick to ``store`` (Parquet); returns the store path."""
    ticks = file_stream(spark, source, schemas.TICKS, glob, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        id_range = F.floor(F.col("tick_id") / F.lit(IDS_PER_RANGE))
        ranges = [r[0] for r in batch.select(id_range).distinct().collect()]
        recorded = tick_bars(spark, store, batch_id).filter(F.col("id_range").isin(ranges)).select("tick_id")
        new = ticks_to_flat_bars(batch).join(recorded, "tick_id", "left_anti")
        write_batch(new.select(*FLAT_COLUMNS, id_range.alias("id_range")), store, batch_id, partition_by=["id_range"])

    run_available(ticks.writeStream.foreachBatch(each), checkpoint)
    return store


PARTIAL_DDL = ("token string, ts timestamp_ntz, first_key struct<ts: timestamp_ntz, tick_id: bigint>, "
               "open double, last_key struct<ts: timestamp_ntz, tick_id: bigint>, close double, "
               "high double, low double, volume double, n_ticks bigint")


def partial_bars(ticks: DataFrame, seconds: int) -> DataFrame:
    """Per (token, bar) partial aggregates that combine associatively across batches."""
    t = ticks.withColumn("bar_ts", truncate_ntz("ts", seconds))
    key = F.struct("ts", "tick_id")
    return t.groupBy("token", "bar_ts").agg(
        F.min(key).alias("first_key"), F.min_by("price", key).alias("open"),
        F.max(key).alias("last_key"), F.max_by("price", key).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("n_ticks"),
    ).withColumnRenamed("bar_ts", "ts")


def combine_partials(partials: DataFrame) -> DataFrame:
    """One bar per token and time from partial bars; the result can be combined again."""
    return partials.groupBy("token", "ts").agg(
        F.min("first_key").alias("first_key"), F.min_by("open", "first_key").alias("open"),
        F.max("last_key").alias("last_key"), F.max_by("close", "last_key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"),
    )


BAR_KEYS = ["token", "ts"]
STORED_DDL = PARTIAL_DDL + ", day date"
OHLCV_COLUMNS = ("token", "ts", "open", "high", "low", "close", "volume", "n_ticks")


def ohlcv_bars(spark: SparkSession, store: str) -> DataFrame:
    """The bars that ``stream_ohlcv_bars`` keeps in ``store``, as of its last run."""
    return change_sets.read_current(spark, store, STORED_DDL, BAR_KEYS).select(*OHLCV_COLUMNS)


def merge_new_partials(spark: SparkSession, partials_path: str, store: str) -> None:
    """Bring the stored bars up to the last batch of partial bars.

    The store knows the last batch it holds, so a run that was stopped before this step is
    caught up by the next one.  Stored bars are read only from the days that new ticks touch.
    """
    batches = sinks.list_numbered(spark, partials_path, BATCH)
    done = change_sets.last_step(spark, store)
    if not batches or batches[-1] == done:
        return
    new = read_batches(spark, partials_path, PARTIAL_DDL).filter(F.col(BATCH) > F.lit(-1 if done is None else done))
    new = new.drop(BATCH).withColumn("day", F.to_date("ts"))
    days = [r.day for r in new.select("day").distinct().collect()]
    known = change_sets.read_current(spark, store, STORED_DDL, BAR_KEYS, only=F.col("day").isin(days))
    touched = known.join(new.select(*BAR_KEYS).distinct(), BAR_KEYS, "left_semi")
    bars = combine_partials(touched.unionByName(new)).withColumn("day", F.to_date("ts"))
    change_sets.write_changes(bars, store, batches[-1], STORED_DDL, BAR_KEYS, partition_by=["day"])


def stream_ohlcv_bars(spark: SparkSession, source: str, out_dir: str, checkpoint: str, seconds: int,
                      glob: str | None = None, lateness: str = "7 hours",
                      max_files_per_trigger: int | None = None) -> dict:
    """Resample arriving ticks into bars by event time; returns paths and the late-tick count.

    ``ohlcv_bars`` reads the bars from the returned path.

    A tick counts when its event time is within ``lateness`` of the newest event time
    seen so far; later ticks are dropped and counted.  Repeated tick ids count once.
    """
    ticks = file_stream(spark, source, schemas.TICKS, glob, max_files_per_trigger)
    events = _usable(ticks).withColumn("event_time", as_event_time("ts")) \
        .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["tick_id"])
    partials_path = os.path.join(out_dir, "partials")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_bars(batch, seconds), partials_path, batch_id)

    q = run_available(events.writeStream.foreachBatch(each), checkpoint)
    late = dropped_by_watermark(q)
    spark.createDataFrame([(int(late),)], "dropped_late bigint").write.mode("append") \
        .parquet(os.path.join(out_dir, "late_ticks"))
    store = os.path.join(out_dir, "bars")
    merge_new_partials(spark, partials_path, store)
    return {"bars": store, "partials": partials_path, "dropped_late": late}
