"""Outcomes of logged signals: which level did later trades reach first, and at what return?

A signal may stay open for long, so joining it with every later trade would grow with the
square of the data.  Instead the search narrows: the extremes of each day name the first
later day that reaches a level, those of its hours the hour and those of its minutes the
minute.  Only that minute's trades (and those left of the signal's own minute) are read one
by one.  Signals are held in hash tables that the trades pass, so trades are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import nan_to_null, token_of, truncate_ntz
from marketlens.session import materialize

DAY, HOUR, MINUTE = 86400, 3600, 60


def _reached(high: str, low: str) -> Column:
    return F.coalesce(F.col(high) >= F.col("_take"), F.lit(False)) | \
        F.coalesce(F.col(low) <= F.col("_stop"), F.lit(False))


def _extremes(prices: DataFrame, seconds: int) -> DataFrame:
    """Highest and lowest price of each token in each day, hour or minute, from trades or shorter spans."""
    return prices.groupBy("_token", truncate_ntz("_at", seconds).alias("_at")).agg(
        F.max("_high").alias("_high"), F.min("_low").alias("_low"))


def _first_later(signals: DataFrame, extremes: DataFrame, seconds: int, near: Column) -> DataFrame:
    """(id, _next): the first day, hour or minute after the signal's own one that reaches a level."""
    later = F.col("_at") > truncate_ntz("created_at", seconds)
    return signals.join(extremes, (F.col("token") == F.col("_token")) & near & later & _reached("_high", "_low")) \
        .groupBy("id").agg(F.min("_at").alias("_next"))


def _with_next(signals: DataFrame, found: DataFrame, seconds: int) -> DataFrame:
    """Each signal once for its own day, hour or minute and once for the later one found for it."""
    own = signals.withColumn("_in", truncate_ntz("created_at", seconds))
    return own.unionByName(signals.join(found.withColumnRenamed("_next", "_in"), "id"))


def signal_outcomes(signal_log: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per LONG signal with the first trade after it at or beyond one of its levels.

    A trade at or below the stop-loss counts as ``stop_loss`` even if it is also at or above
    the take-profit.  Signals that no trade settled are ``open``, or ``no_levels`` when they
    have no level to reach.
    """
    signals = signal_log.filter(F.col("signal_status") == "LONG").select(
        "id", "token", "created_at", "price",
        nan_to_null("take_profit").alias("_take"), nan_to_null("stop_loss").alias("_stop"))
    levels = signals.select("id", "token", "created_at", "_take", "_stop") \
        .filter(F.col("_take").isNotNull() | F.col("_stop").isNotNull())
    # Redelivered ticks are copies: they change neither an extreme nor the first trade at a level.
    trades = ticks.filter((F.col("price") > 0) & ~F.isnan("price")).select(
        token_of("ticker").alias("token"), "ts", "tick_id", "price")

    # Written, because the hours and days are made from the minutes, and all trades need one pass for them.
    minutes = materialize(_extremes(trades.select(
        F.col("token").alias("_token"), F.col("ts").alias("_at"),
        F.col("price").alias("_high"), F.col("price").alias("_low")), MINUTE))
    hours = _extremes(minutes, HOUR)
    asked = _with_next(levels, _first_later(levels, _extremes(hours, DAY), DAY, F.lit(True)), DAY)
    for extremes, seconds, around in ((hours, HOUR, DAY), (minutes, MINUTE, HOUR)):
        near = truncate_ntz("_at", around) == F.col("_in")
        asked = _with_next(levels, _first_later(asked, extremes, seconds, near), seconds)

    # The time comes first and alone: its minimum needs no sort of all trades beyond a level.
    timed = trades.select(F.col("token").alias("_token"), "ts", "tick_id", F.col("price").alias("exit_price"))
    reached = (F.col("token") == F.col("_token")) & _reached("exit_price", "exit_price")
    first = asked.hint("shuffle_hash").join(
        timed, reached & (F.col("_in") == truncate_ntz("ts", MINUTE)) & (F.col("ts") > F.col("created_at"))) \
        .groupBy("id").agg(F.min("ts").alias("_exit_ts"))
    settled = levels.join(first, "id").hint("shuffle_hash").join(timed, reached & (F.col("_exit_ts") == F.col("ts"))) \
        .groupBy("id").agg(F.min(F.struct("ts", "tick_id", "exit_price")).alias("_exit"))

    price = F.col("_exit.exit_price")
    outcome = (F.when(price <= F.col("_stop"), "stop_loss").when(price.isNotNull(), "take_profit")
               .when(F.col("_take").isNull() & F.col("_stop").isNull(), "no_levels").otherwise("open"))
    return signals.join(settled, "id", "left").select(
        "id", "token", "created_at", "price", outcome.alias("outcome"), F.col("_exit.ts").alias("exit_ts"),
        price.alias("exit_price"), (F.try_divide(price, nan_to_null("price")) - 1).alias("trade_return"))
