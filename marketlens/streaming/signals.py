"""Signal streams: the live signal board and the scan of all tokens on each batch of ticks.

``stream_signal_board`` is a streaming aggregation (state: one row per token) whose full
board is published after every micro-batch.

``stream_signal_scan`` keeps the ticks of every batch, and on each batch rescans every
token over the whole bar store, with models that it may have just retrained on it.
``stream_live_cycle`` does so over a store of proper hourly bars and always retrains.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config, schemas
from marketlens.functions.parsing import token_of
from marketlens.operators.alerts import OUTBOX_COLUMNS, signal_alerts
from marketlens.operators.bars import BAR_COLUMNS
from marketlens.operators.signals import SIGNAL_COLUMNS, activity
from marketlens.plans.features import inference_set, training_set
from marketlens.plans.hourly_store import hourly_bars
from marketlens.plans.modeling import score_latest, train_models
from marketlens.plans.scan import SCAN_COLUMNS, scan_signals, with_signal_ids
from marketlens.session import new_workspace
from marketlens.sources.sinks import write_version
from marketlens.streaming.common import BATCH, file_stream, read_batches, run_available, write_batch

BOARD_COLUMNS = SIGNAL_COLUMNS + ("activity",)
BOARD_DDL = ("id bigint, token string, price double, probability double, signal_status string, "
             "take_profit double, stop_loss double, created_at timestamp_ntz, activity string")
logger = logging.getLogger(__name__)


def stream_signal_board(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Keep the latest signal per token; publish the whole board after every micro-batch."""
    signals = file_stream(spark, source, schemas.SIGNAL_LOG, glob, max_files_per_trigger)
    cols = [c for c in SIGNAL_COLUMNS if c != "token"]
    board = signals.groupBy("token").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "id")).alias("s"))
    board_path = os.path.join(out_dir, "signal_board")

    def each(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("token", *[F.col(f"s.{c}").alias(c) for c in cols])
        b = b.withColumn("activity", activity(F.col("probability"), F.col("signal_status")))
        write_batch(b.select(*BOARD_COLUMNS), board_path, batch_id)

    run_available(board.writeStream.outputMode("complete").foreachBatch(each), checkpoint)
    return board_path


def latest_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The board as published by the newest micro-batch; empty before the first one."""
    b = read_batches(spark, board_path, BOARD_DDL)
    newest = b.agg(F.max(BATCH).alias("m")).first()["m"]
    return b.filter(F.col(BATCH) == F.lit(newest)).drop(BATCH)


def with_flat_bars(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """``history`` and a flat bar for each tick; a tick replaces a stored bar of its time."""
    newest = history.agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("m")).first()["m"]
    flat = ticks.select(token_of("ticker").alias("token"), "ts",
                        *[F.col("price").alias(c) for c in ("open", "high", "low", "close")],
                        F.lit(0.0).alias("volume"), (F.lit(newest + 1) + F.col(BATCH)).cast("long").alias("load_id"))
    return history.select(*BAR_COLUMNS, "load_id").unionByName(flat)


TICKS_DDL = "tick_id bigint, ticker string, ts timestamp_ntz, price double, size double, received_at timestamp"
ROWS_DDL = ("id bigint, token string, price double, probability double, signal_status string, "
            "take_profit double, stop_loss double, created_at timestamp_ntz, bar_ts timestamp_ntz")
ALERTS_DDL = "kind string, alert_key string, text string, parse_mode string, created_at timestamp_ntz"


def stream_signal_scan(spark: SparkSession, source: str, history: DataFrame, params: DataFrame,
                       signal_log: DataFrame, outbox: DataFrame, model_root: str, out_dir: str,
                       checkpoint: str, as_of: dt.datetime = config.RUN_AS_OF, glob: str | None = None,
                       retrain=None, max_files_per_trigger: int | None = None,
                       build_store=None) -> dict:
    """On each batch of ticks: update the bar store, optionally retrain, score, log, alert.

    The store holds the stored bars and a flat bar for every tick so far, those of the batch
    included.  Features and training use all of it, so that a quiet token still meets the
    anchor's bars of its own time.  ``retrain`` is an optional callable
    ``(store, batch_id) -> None`` that writes a new model version under ``model_root``.
    Scoring uses the newest complete version, also when retraining fails.

    ``build_store`` is an optional callable ``(history, ticks so far) -> store`` for another
    kind of store.  It gets every tick as it arrived, redelivered and late ones included.
    """
    ticks_path = os.path.join(out_dir, "ticks")
    rows_path = os.path.join(out_dir, "signal_log_appends")
    alerts_path = os.path.join(out_dir, "alert_outbox")
    ticks = file_stream(spark, source, schemas.TICKS, glob, max_files_per_trigger)
    if build_store is None:
        build_store = with_flat_bars
        # A redelivered tick makes the same bar again, and the store keeps one bar for each time.
        ticks = ticks.filter(F.col("price").isNotNull() & ~F.isnan("price"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, ticks_path, batch_id)
        arrived = read_batches(spark, ticks_path, TICKS_DDL, before=batch_id + 1)
        if batch_id and arrived.filter(F.col(BATCH) == batch_id).isEmpty():
            return  # Spark also runs batches without rows, to clear old state.
        store = build_store(history, arrived)
        if retrain is not None:
            try:
                retrain(store, batch_id)
            except Exception:
                logger.warning("batch %s scans with the models of an earlier one", batch_id, exc_info=True)
        scored = score_latest(spark, inference_set(store), model_root)
        rows = scan_signals(scored, params, as_of)
        earlier = read_batches(spark, rows_path, ROWS_DDL, before=batch_id).drop(BATCH)
        log = signal_log.select(*SIGNAL_COLUMNS).unionByName(earlier.select(*SIGNAL_COLUMNS))
        logged = with_signal_ids(rows, log)
        write_batch(logged, rows_path, batch_id)
        logged = read_batches(spark, rows_path, ROWS_DDL).filter(F.col(BATCH) == batch_id).drop(BATCH)
        sent = outbox.select(*OUTBOX_COLUMNS).unionByName(
            read_batches(spark, alerts_path, ALERTS_DDL, before=batch_id).drop(BATCH))
        write_batch(signal_alerts(logged, sent, bar_ts="bar_ts").select(*OUTBOX_COLUMNS), alerts_path, batch_id)

    run_available(ticks.writeStream.foreachBatch(each), checkpoint)
    return {"ticks": ticks_path, "signal_log": rows_path, "alerts": alerts_path}


def stream_live_cycle(spark: SparkSession, source: str, history: DataFrame, params: DataFrame,
                      signal_log: DataFrame, outbox: DataFrame, out_dir: str, checkpoint: str,
                      as_of: dt.datetime = config.RUN_AS_OF, glob: str | None = None,
                      max_files_per_trigger: int | None = None, model_params: dict | None = None) -> dict:
    """On each batch of ticks: rebuild the hourly store, retrain every model, then scan with them.

    Each cycle writes a new version of the store and of the models.
    """
    model_root = os.path.join(out_dir, "models")

    def hourly_store(stored: DataFrame, ticks: DataFrame) -> DataFrame:
        bars = hourly_bars(stored, ticks).withColumn("load_id", F.lit(0).cast("long"))
        return spark.read.parquet(write_version(bars, os.path.join(out_dir, "bars")))

    def retrain(store: DataFrame, batch_id: int) -> None:
        train_models(spark, training_set(store, params), model_root, new_workspace(spark, "training"), model_params)

    paths = stream_signal_scan(spark, source, history, params, signal_log, outbox, model_root, out_dir, checkpoint,
                               as_of, glob, retrain, max_files_per_trigger, hourly_store)
    return paths | {"models": model_root}


def logged_signals(spark: SparkSession, log_path: str) -> DataFrame:
    """The signal rows of all batches that were scanned so far."""
    return read_batches(spark, log_path, ROWS_DDL).drop(BATCH)


def latest_scan(spark: SparkSession, log_path: str) -> DataFrame:
    """The signal rows of the newest batch that was scanned; none before the first one."""
    rows = read_batches(spark, log_path, ROWS_DDL)
    newest = rows.agg(F.max(BATCH).alias("m")).first()["m"]
    return rows.filter(F.col(BATCH) == F.lit(newest)).select(*SCAN_COLUMNS)
