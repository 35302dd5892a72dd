"""News streams: continuous ingest of search responses and once-per-title alerts.

Each micro-batch is processed with the batch jobs against the log plus everything the
stream stored in earlier batches, and its outputs are written under its batch id; a
replayed batch replaces its own outputs and sees exactly the same earlier state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.alerts import OUTBOX_COLUMNS, news_alerts
from marketlens.plans.news_ingest import LOG_COLUMNS, STORED_COLUMNS, ingest_news, with_log_ids
from marketlens.sources.articles import article_parse_rejects
from marketlens.streaming.common import BATCH, file_stream, read_batches, run_available, write_batch

STORED_DDL = ("title string, source_name string, description string, url string, published_at timestamp_ntz, "
              "sentiment string, created_at timestamp_ntz, response_id bigint, position int")
LOG_DDL = ("id bigint, source_name string, title string, description string, url string, "
           "published_at timestamp_ntz, sentiment string, created_at timestamp_ntz")
ALERT_DDL = "alert_key string, kind string, news_id bigint, created_at timestamp_ntz"


def stream_news_ingest(spark: SparkSession, source: str, news_log: DataFrame, lexicon: DataFrame,
                       out_dir: str, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> dict:
    """Ingest arriving responses batch by batch; returns the output table paths."""
    stored_path = os.path.join(out_dir, "stored_articles")
    log_path = os.path.join(out_dir, "news_log_appends")
    alerts_path = os.path.join(out_dir, "alert_outbox")
    rejects_path = os.path.join(out_dir, "article_rejects")
    responses = file_stream(spark, source, schemas.ARTICLE_RESPONSES, glob, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, log_path, LOG_DDL, before=batch_id).drop(BATCH)
        log = news_log.select(*LOG_COLUMNS).unionByName(earlier)
        batch = batch.persist()
        write_batch(article_parse_rejects(batch), rejects_path, batch_id)
        stored = ingest_news(batch, log, lexicon)
        write_batch(stored, stored_path, batch_id)
        stored = read_batches(spark, stored_path, STORED_DDL).filter(F.col(BATCH) == batch_id).drop(BATCH)
        write_batch(with_log_ids(stored, log), log_path, batch_id)
        write_batch(news_alerts(stored).select(*OUTBOX_COLUMNS), alerts_path, batch_id)
        batch.unpersist()

    run_available(responses.writeStream.foreachBatch(each), checkpoint)
    return {"stored": stored_path, "news_log": log_path, "alerts": alerts_path, "rejects": rejects_path}


def stored_articles(spark: SparkSession, path: str) -> DataFrame:
    """The articles that ``stream_news_ingest`` has stored so far."""
    return read_batches(spark, path, STORED_DDL).select(*STORED_COLUMNS)


def stream_news_alerts(spark: SparkSession, source: str, outbox: DataFrame, out_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """One alert per distinct title as stored articles arrive; a title is never alerted twice."""
    alerts_path = os.path.join(out_dir, "news_alerts")
    sent_before = outbox.filter(F.col("kind") == "news").select(F.col("alert_key").alias("title")).distinct()
    articles = file_stream(spark, source, schemas.NEWS_LOG, glob, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        first = batch.filter(F.col("title").isNotNull()).groupBy("title").agg(
            F.min_by(F.struct("id", "created_at"), "id").alias("r"))
        earlier = read_batches(spark, alerts_path, ALERT_DDL, before=batch_id) \
            .select(F.col("alert_key").alias("title"))
        new = first.join(sent_before, "title", "left_anti").join(earlier, "title", "left_anti")
        write_batch(new.select(F.col("title").alias("alert_key"), F.lit("news").alias("kind"),
                               F.col("r.id").alias("news_id"), F.col("r.created_at").alias("created_at")),
                    alerts_path, batch_id)

    run_available(articles.writeStream.foreachBatch(each), checkpoint)
    return alerts_path


def sent_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that ``stream_news_alerts`` has written so far."""
    return read_batches(spark, path, ALERT_DDL).drop(BATCH)
