"""Signal scan: score every token's newest bar, decide, set levels, log and alert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators.alerts import as_outbox, signal_alerts
from marketlens.operators.blocks import ROW, number_rows
from marketlens.operators.signals import as_percent, decide_signals
from marketlens.sources import sinks

SCAN_COLUMNS = ("token", "bar_ts", "price", "probability", "signal_status", "take_profit", "stop_loss",
                "created_at")


def scan_signals(scored: DataFrame, params: DataFrame, as_of: dt.datetime = config.RUN_AS_OF) -> DataFrame:
    """One signal row per scored token; ``scored`` has token, ts, close and probability (0-1)."""
    s = scored.select("token", F.col("ts").alias("bar_ts"), F.col("close").alias("price"),
                      F.col("probability").alias("p"))
    d = decide_signals(s, params)
    return d.select("token", "bar_ts", "price", as_percent(F.col("p")).alias("probability"),
                    "signal_status", "take_profit", "stop_loss",
                    F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def with_signal_ids(rows: DataFrame, signal_log: DataFrame) -> DataFrame:
    """Signal-log rows with ids continuing above the log's largest id, in token order."""
    top = signal_log.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("_top")).withColumn("_all", F.lit(0))
    numbered = number_rows(rows.withColumn("_all", F.lit(0)), key="_all", order=["created_at", "token"])
    j = numbered.join(F.broadcast(top), "_all")
    return j.select((F.col("_top") + F.col(ROW) + 1).alias("id"), "token", "price", "probability",
                    "signal_status", "take_profit", "stop_loss", "created_at", "bar_ts")


def run_scan(rows: DataFrame, signal_log: DataFrame, outbox: DataFrame, out_dir: str) -> dict[str, str]:
    """Append every scan row to the signal log and one alert per new LONG token and bar hour."""
    spark = rows.sparkSession
    rows_path = sinks.append(rows, os.path.join(out_dir, "scan_rows"))
    rows = spark.read.parquet(rows_path)
    logged = with_signal_ids(rows, signal_log)
    log_path = sinks.append(logged.drop("bar_ts"), os.path.join(out_dir, "signal_log"))
    alerts = signal_alerts(logged, outbox, bar_ts="bar_ts")
    alerts_path = sinks.append(as_outbox(alerts), os.path.join(out_dir, "alert_outbox"))
    return {"rows": rows_path, "signal_log": log_path, "alerts": alerts_path}
