"""Which token's volatility announces the moves of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Hours ahead over which a coming move is measured.
AHEAD = 3
#: Hours that two tokens must share before their correlation counts.
MIN_HOURS = 100


def _moves(prices: DataFrame, hours: int) -> DataFrame:
    """The absolute price move from each hour to ``hours`` later, where both have a bar."""
    later = prices.select("token", (F.col("ts") - F.expr(f"INTERVAL {hours} HOURS")).alias("ts"),
                          F.col("close").alias("later"))
    return prices.join(later, ["token", "ts"]).select(
        "token", "ts", F.abs(F.col("later") / F.col("close") - 1).alias("move"))


def rank_anchors(bars: DataFrame) -> DataFrame:
    """Tokens by how well their last hour's volatility goes with other tokens' next moves.

    ``bars`` has one row for each token and full hour.  Every token is correlated with every other
    one over the hours that both have; a pair counts from ``MIN_HOURS`` such hours on, if neither
    side is constant.  Returns token, n_tokens (pairs that count), mean_correlation and place.
    The pairs of an hour are summed up before they are shuffled.
    """
    prices = materialize(bars.filter((F.col("close") > 0) & (F.col("close") < F.lit(float("inf"))))
                         .select("token", "ts", "close"))
    volatility = _moves(prices, 1).select(
        "token", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("ts"), F.col("move").alias("volatility"))
    coming = _moves(prices, AHEAD).withColumnRenamed("token", "other")
    # corr itself fails on a constant side.
    correlation = F.try_divide(F.covar_pop("volatility", "move"), F.stddev_pop("volatility") * F.stddev_pop("move"))
    pairs = volatility.join(coming, "ts").filter("token <> other").groupBy("token", "other").agg(
        F.count("*").alias("n"), correlation.alias("correlation"),
        *[(F.max(c) > F.min(c)).alias(f"{c}_varies") for c in ("volatility", "move")])
    counting = pairs.filter(F.col("volatility_varies") & F.col("move_varies") & (F.col("n") >= MIN_HOURS))
    means = counting.groupBy("token").agg(
        F.count("*").alias("n_tokens"), F.avg("correlation").alias("mean_correlation"))
    # One row per token is left here.
    return means.withColumn("place", F.row_number().over(Window.orderBy(F.desc("mean_correlation"), "token")))
