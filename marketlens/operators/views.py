"""Dashboard views over the stored logs: news feed, sentiment counts, latest article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import config
from marketlens.functions import text as TX
from marketlens.operators.signals import signal_board

NEWS_COLUMNS = ("id", "source_name", "title", "url", "published_at", "sentiment", "created_at")


def news_feed(news: DataFrame, n: int = config.FEED_ROWS) -> DataFrame:
    """The ``n`` latest stored articles (created_at, then id), numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k; only ``n`` rows reach the
    final numbering.
    """
    top = news.orderBy(F.desc("created_at"), F.desc("id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("created_at"), F.desc("id"))).cast("int"))
    label = TX.display_label("sentiment")
    return ranked.select("rank", "id", "source_name", "title", TX.short_title("title").alias("short_title"),
                         "description", "url", "published_at", "sentiment", label.alias("label"),
                         TX.label_color(label).alias("color"), "created_at")


def feed_sentiment_counts(feed: DataFrame) -> DataFrame:
    """Exact POSITIVE, NEGATIVE and NEUTRAL counts over the feed; one row, zeros included."""
    s = F.col("sentiment")
    return feed.agg(F.count_if(s == "POSITIVE").alias("positive"),
                    F.count_if(s == "NEGATIVE").alias("negative"),
                    F.count_if(s == "NEUTRAL").alias("neutral"))


def latest_news(news: DataFrame) -> DataFrame:
    """The article with the largest id, empty or missing sentiment shown as NEUTRAL."""
    cols = [c for c in NEWS_COLUMNS]
    top = news.agg(F.max_by(F.struct(*cols), F.col("id")).alias("_n"))
    return top.filter(F.col("_n").isNotNull()).select(
        *[TX.sentiment_or_neutral(F.col("_n.sentiment")).alias(c) if c == "sentiment"
          else F.col(f"_n.{c}").alias(c) for c in cols])


def unsent_news(latest: DataFrame, outbox: DataFrame) -> DataFrame:
    """The latest article unless its exact title was already sent as a news alert."""
    sent = outbox.filter(F.col("kind") == "news").select(F.col("alert_key").alias("title")).distinct()
    return latest.join(sent, "title", "left_anti").select(*NEWS_COLUMNS)


def signal_display(board: DataFrame) -> DataFrame:
    """Display texts of the signal board: price, levels and sync time."""
    return board.select(
        "token",
        TX.with_separators("price", 4).alias("price_text"),
        TX.with_separators("take_profit", 2).alias("tp_text"),
        TX.with_separators("stop_loss", 2).alias("sl_text"),
        F.date_format("created_at", "HH:mm:ss").alias("time_text"),
    )


def dashboard_views(signals: DataFrame, news: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's three result sets."""
    feed = news_feed(news)
    return {"signal_board": signal_board(signals), "news_feed": feed,
            "sentiment_counts": feed_sentiment_counts(feed)}
