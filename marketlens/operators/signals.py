"""Signal decisions, risk levels, rederivation, rescoring and the latest-signal board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.params import with_settings

LONG = "LONG"
WAIT = "Wait & See"


def decide(p: Column, min_probability: Column) -> Column:
    """LONG when the unrounded probability reaches the threshold."""
    return F.when(p >= min_probability, F.lit(LONG)).otherwise(F.lit(WAIT))


def risk_levels(status: Column, price: Column, tp: Column, sl: Column) -> tuple[Column, Column]:
    """Take-profit and stop-loss prices for LONG (NULL without a fraction), else NULL."""
    is_long = status == F.lit(LONG)
    return (F.when(is_long, price * (F.lit(1.0) + tp)),
            F.when(is_long, price * (F.lit(1.0) - sl)))


def as_percent(p: Column) -> Column:
    """Probability 0-1 as a 0-100 percentage with two decimals, for storage."""
    return F.round(p * F.lit(100.0), 2)


def decide_signals(scored: DataFrame, params: DataFrame, p: str = "p", price: str = "price") -> DataFrame:
    """Add ``signal_status``, ``take_profit`` and ``stop_loss`` from ``p`` and token settings."""
    s = with_settings(scored, params)
    status = decide(F.col(p), F.col("min_probability"))
    s = s.withColumn("signal_status", status)
    tp, sl = risk_levels(F.col("signal_status"), F.col(price), F.col("take_profit"), F.col("stop_loss"))
    return s.withColumn("_tp", tp).withColumn("_sl", sl) \
        .drop("take_profit", "stop_loss", "listed", "label_move", "min_probability") \
        .withColumnRenamed("_tp", "take_profit").withColumnRenamed("_sl", "stop_loss")


def _close(a: Column, b: Column) -> Column:
    """Equal within 1e-9 relative, NULL equal to NULL."""
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near, F.lit(False))


def rederive_signals(signals: DataFrame, params: DataFrame) -> DataFrame:
    """Recompute status and levels of each logged signal and flag disagreement."""
    s = signals.filter(F.col("probability").isNotNull()) \
        .withColumn("_p", F.col("probability") / F.lit(100.0))
    d = decide_signals(s.withColumnRenamed("take_profit", "_stored_tp")
                       .withColumnRenamed("stop_loss", "_stored_sl")
                       .withColumnRenamed("signal_status", "_stored_status"), params, p="_p")
    matches = ((F.col("_stored_status") == F.col("signal_status"))
               & _close(F.col("_stored_tp"), F.col("take_profit"))
               & _close(F.col("_stored_sl"), F.col("stop_loss")))
    return d.select("id", "token", "price", "signal_status", "take_profit", "stop_loss",
                    F.coalesce(matches, F.lit(False)).alias("matches"))


def apply_scores(signals: DataFrame, scores: DataFrame, params: DataFrame) -> DataFrame:
    """Write new scores back by id: probability, status and both levels are replaced.

    ``scores`` holds ``id`` and ``p`` (0-1).  A matched row takes the new values even
    when they are NULL, so a LONG row rescored below its threshold loses its levels.
    """
    base = signals.select("id", "token", "price")
    new = decide_signals(base.join(scores.select("id", "p"), "id", "inner"), params)
    new = new.select("id", as_percent(F.col("p")).alias("_np"), F.col("signal_status").alias("_ns"),
                     F.col("take_profit").alias("_ntp"), F.col("stop_loss").alias("_nsl"),
                     F.lit(True).alias("_hit"))
    j = signals.join(new, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "id", "token", "price",
        F.when(hit, F.col("_np")).otherwise(F.col("probability")).alias("probability"),
        F.when(hit, F.col("_ns")).otherwise(F.col("signal_status")).alias("signal_status"),
        F.when(hit, F.col("_ntp")).otherwise(F.col("take_profit")).alias("take_profit"),
        F.when(hit, F.col("_nsl")).otherwise(F.col("stop_loss")).alias("stop_loss"),
        "created_at",
    )


def activity(probability: Column, status: Column) -> Column:
    """Active when probability > 0 and the status contains LONG, else Idle."""
    return F.when((probability > 0) & status.contains(LONG), F.lit("Active")).otherwise(F.lit("Idle"))


SIGNAL_COLUMNS = ("id", "token", "price", "probability", "signal_status", "take_profit", "stop_loss",
                  "created_at")


def latest_signals(signals: DataFrame) -> DataFrame:
    """Each token's row with the latest created_at, ties broken by the largest id."""
    cols = [c for c in SIGNAL_COLUMNS if c != "token"]
    picked = signals.groupBy("token").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "id")).alias("_s"))
    return picked.select(*[F.col("token") if c == "token" else F.col(f"_s.{c}").alias(c)
                           for c in SIGNAL_COLUMNS])


def signal_board(signals: DataFrame) -> DataFrame:
    """The latest signal per token with its activity state."""
    b = latest_signals(signals)
    return b.withColumn("activity", activity(F.col("probability"), F.col("signal_status")))
