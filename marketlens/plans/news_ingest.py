"""News ingest: parse, select, dedup, label and store new articles, then alert.

    responses -> parse (rejects quarantined) -> topic filter -> ten newest per response
              -> titles present -> first arrival per title, not yet stored
              -> publish time, sentiment -> news log append + outbox append
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_published
from marketlens.functions.text import article_text
from marketlens.operators.alerts import as_outbox, news_alerts
from marketlens.operators.blocks import ROW, number_rows
from marketlens.operators.news import selected_new_articles
from marketlens.operators.sentiment import merge_lexicon, override_lexicon, score_sentiment
from marketlens.sources import sinks
from marketlens.sources.articles import article_parse_rejects, parse_article_responses

STORED_COLUMNS = ("title", "source_name", "description", "url", "published_at", "sentiment",
                  "created_at", "response_id", "position")
LOG_COLUMNS = ("id", "source_name", "title", "description", "url", "published_at", "sentiment",
               "created_at")


def scoring_lexicon(base: DataFrame | None) -> DataFrame:
    """The base lexicon merged with the domain overrides (the overrides alone without one)."""
    if base is None:
        raise ValueError("a base lexicon table is required")
    return merge_lexicon(base, override_lexicon(base.sparkSession)).select("word", "valence")


def ingest_news(responses: DataFrame, news_log: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The articles this run stores, one per new title, with publish time and sentiment."""
    parsed = parse_article_responses(responses)
    new = selected_new_articles(parsed, news_log)
    new = new.withColumn("published_at", parse_published("published_raw", "fetched_at")) \
        .withColumn("created_at", F.col("fetched_at")) \
        .withColumn("_text", article_text("title", "description"))
    keep = [c for c in STORED_COLUMNS if c not in ("title", "sentiment")]
    return score_sentiment(new, ["title"], "_text", lexicon, carry=keep).select(*STORED_COLUMNS)


def with_log_ids(stored: DataFrame, news_log: DataFrame) -> DataFrame:
    """Log rows for stored articles, ids continuing above the log's largest id in arrival order."""
    top = news_log.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("_top")).withColumn("_all", F.lit(0))
    numbered = number_rows(stored.withColumn("_all", F.lit(0)), key="_all",
                           order=["created_at", "response_id", "position"])
    j = numbered.join(F.broadcast(top), "_all")
    return j.select((F.col("_top") + F.col(ROW) + 1).alias("id"), *[c for c in LOG_COLUMNS if c != "id"])


def run_ingest(responses: DataFrame, news_log: DataFrame, lexicon: DataFrame, out_dir: str) -> dict[str, str]:
    """Quarantine unreadable responses, append stored articles to the log, append alerts."""
    rejects = sinks.append(article_parse_rejects(responses), os.path.join(out_dir, "article_rejects"))
    stored = ingest_news(responses, news_log, lexicon)
    stored_path = sinks.append(stored, os.path.join(out_dir, "stored_articles"))
    spark = responses.sparkSession
    stored = spark.read.parquet(stored_path)
    log_path = sinks.append(with_log_ids(stored, news_log), os.path.join(out_dir, "news_log"))
    alerts_path = sinks.append(as_outbox(news_alerts(stored)), os.path.join(out_dir, "alert_outbox"))
    return {"rejects": rejects, "stored": stored_path, "news_log": log_path, "alerts": alerts_path}
