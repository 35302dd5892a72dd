"""Alert outbox rows: one Markdown alert per LONG token and bar hour, one HTML per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text as TX
from marketlens.functions.parsing import truncate_ntz
from marketlens.operators.signals import LONG

OUTBOX_COLUMNS = ("kind", "alert_key", "text", "parse_mode", "created_at")


def signal_alert_key(token: str, bar_ts) -> F.Column:
    return F.concat(F.col(token), F.lit("|"), F.date_format(bar_ts, "yyyy-MM-dd'T'HH:mm:ss"))


def signal_alerts(signals: DataFrame, outbox: DataFrame, bar_ts: str | None = None) -> DataFrame:
    """New LONG alerts keyed ``token|bar hour``, skipping keys already in the outbox.

    ``bar_ts`` names the bar time column; by default the signal's created_at hour.
    """
    longs = signals.filter(F.col("signal_status") == F.lit(LONG))
    hour = truncate_ntz(bar_ts if bar_ts else "created_at", 3600)
    longs = longs.withColumn("bar_hour", hour).withColumn("alert_key", signal_alert_key("token", F.col("bar_hour")))
    cols = ["id", "token", "price", "probability", "take_profit", "stop_loss", "created_at", "bar_hour"]
    first = longs.groupBy("alert_key").agg(
        F.min_by(F.struct(*cols), F.struct("created_at", "id")).alias("_s"))
    first = first.select("alert_key", *[F.col(f"_s.{c}").alias(c) for c in cols])
    sent = outbox.filter(F.col("kind") == "signal").select("alert_key").distinct()
    new = first.join(sent, "alert_key", "left_anti")
    text = TX.signal_message("token", "price", "take_profit", "stop_loss", "probability", "bar_hour")
    return new.select("alert_key", "token", F.col("id").alias("signal_id"), F.lit("signal").alias("kind"),
                      F.lit("Markdown").alias("parse_mode"), text.alias("text"), "created_at")


def news_alerts(stored: DataFrame) -> DataFrame:
    """One HTML alert per newly stored article (title, source, link, sentiment marker)."""
    text = TX.news_message("title", "source_name", "url", "sentiment")
    return stored.select(F.col("title").alias("alert_key"), F.lit("news").alias("kind"),
                         F.lit("HTML").alias("parse_mode"), text.alias("text"), "created_at")


def as_outbox(alerts: DataFrame) -> DataFrame:
    return alerts.select(*OUTBOX_COLUMNS)
