"""A bar store with one proper bar per token and hour, and what news did to its prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import truncate_ntz
from marketlens.operators.bars import BAR_COLUMNS, clean_bars, resample_ticks

HOUR = 3600
#: Hours over which a price is followed after an article.
REACTION_HOURS = 3


def hourly_bars(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Clean stored bars of full hours, and bars from ticks for the hours that have none.

    Flat bars from live polling, which lie between full hours, are dropped. Nothing is
    interpolated: hours with neither bars nor ticks stay missing.
    """
    stored = clean_bars(history).filter(F.col("ts") == truncate_ntz("ts", HOUR))
    live = resample_ticks(ticks, HOUR).join(stored.select("token", "ts"), ["token", "ts"], "left_anti")
    return stored.withColumn("source", F.lit("stored")).unionByName(
        live.select(*BAR_COLUMNS, F.lit("ticks").alias("source")))


def news_reaction(bars: DataFrame, news: DataFrame) -> DataFrame:
    """How each token moved in the hours after articles of each sentiment.

    An article counts from the last bar that was complete when it appeared. Articles are
    counted per hour and sentiment before they meet the bars, so each bar meets one row per
    sentiment, however many articles an hour has.
    """
    priced = bars.filter("close <> 0").select("token", "ts", "close")
    later = priced.select("token", (F.col("ts") - F.expr(f"INTERVAL {REACTION_HOURS} HOURS")).alias("ts"),
                          F.col("close").alias("later"))
    moves = priced.join(later, ["token", "ts"]).select(
        "token", "ts", (F.col("later") / F.col("close") - 1).alias("move"))
    usual = moves.groupBy("token").agg(F.avg(F.abs("move")).alias("usual_abs_move"))
    articles = news.groupBy(
        (truncate_ntz("published_at", HOUR) - F.expr("INTERVAL 1 HOUR")).alias("ts"),
        F.coalesce(F.nullif("sentiment", F.lit("")), F.lit("NEUTRAL")).alias("sentiment"),
    ).agg(F.count("*").alias("n"))
    n = F.sum("n")
    return moves.join(articles, "ts").groupBy("token", "sentiment").agg(
        n.alias("n_articles"), (F.sum(F.col("n") * F.col("move")) / n).alias("mean_move"),
        (F.sum(F.col("n") * F.abs("move")) / n).alias("mean_abs_move"),
    ).join(usual, "token").select(
        "token", "sentiment", "n_articles", "mean_move", "mean_abs_move", "usual_abs_move")
