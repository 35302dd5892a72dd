"""News streams store and announce each title once, however responses fall into batches."""

import datetime as dt

import pytest

from compare import compare
from marketlens import jobs, schemas
from marketlens.plans.news_ingest import STORED_COLUMNS, ingest_news, scoring_lexicon
from marketlens.sources.tables import read_table
from marketlens.streaming.news import stream_news_alerts, stream_news_ingest


def land(rows, folder):
    """One more file of ``rows`` in the folder that a stream reads."""
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_over_batches_and_a_restart_equals_one_run(spark, sf0001, tmp_path):
    responses, log = (read_table(spark, sf0001, t) for t in ("article_responses", "news_log"))
    log = log.filter("id % 10 = 0")  # The whole log knows every title already.
    lexicon = scoring_lexicon(read_table(spark, sf0001, "lexicon"))
    source, out, checkpoint = (str(tmp_path / n) for n in ("landed", "out", "checkpoint"))
    times = [r.fetched_at for r in responses.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], dt.datetime(9999, 1, 1)]
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        land(responses.filter((responses.fetched_at >= start) & (responses.fetched_at < end)), source)
        if k > 0:  # Two files wait for the first run, one for the second.
            paths = stream_news_ingest(spark, source, log, lexicon, out, checkpoint, max_files_per_trigger=1)
    stored = spark.read.parquet(paths["stored"]).select(*STORED_COLUMNS).toPandas()
    expected = ingest_news(responses, log, lexicon).toPandas()
    assert len(expected) and not compare(stored, expected)
    appended = spark.read.parquet(paths["news_log"])
    assert appended.count() == appended.select("id").distinct().count() == len(expected)
    assert appended.agg({"id": "min"}).first()[0] > log.agg({"id": "max"}).first()[0]
    assert spark.read.parquet(paths["alerts"]).count() == len(expected)


@pytest.mark.parametrize("files", [1, 10])
def test_a_title_is_announced_once(spark, tmp_path, files):
    # The titles are made up for the test.
    at = dt.datetime(2026, 1, 1)
    source, out, checkpoint = (str(tmp_path / n) for n in ("landed", "out", "checkpoint"))
    outbox = spark.createDataFrame(
        [("news", "Sent before", "", "HTML", at), ("signal", "Only a signal", "", "HTML", at)], schemas.ALERT_OUTBOX)

    def arrive(*titles):
        rows = [(i, "s", t, None, None, at, "NEUTRAL", at) for i, t in titles]
        land(spark.createDataFrame(rows, schemas.NEWS_LOG), source)

    arrive((1, "One"), (2, "one"), (3, "One"), (4, "Sent before"), (5, None))
    arrive((6, "One"), (7, "Only a signal"))
    stream_news_alerts(spark, source, outbox, out, checkpoint, max_files_per_trigger=files)
    arrive((8, "one"), (9, "Two "))
    path = stream_news_alerts(spark, source, outbox, out, checkpoint, max_files_per_trigger=files)
    found = sorted((r.news_id, r.alert_key, r.kind) for r in spark.read.parquet(path).collect())
    assert found == [(1, "One", "news"), (2, "one", "news"), (7, "Only a signal", "news"), (9, "Two ", "news")]


@pytest.mark.parametrize("name", ["stream_signal_board", "stream_news_alerts", "stream_news_ingest"])
def test_a_table_of_several_files_streams_like_one_file(spark, sf0001, tmp_path, name):
    for table in ("signal_log", "news_log", "alert_outbox", "article_responses", "lexicon"):
        rows = read_table(spark, sf0001, table)
        if table == "news_log":
            rows = rows.filter("id % 10 = 0")  # The whole log knows every title already.
        rows.repartition(3).write.parquet(str(tmp_path / "folders" / f"{table}.parquet"))
        one = tmp_path / "files" / f"{table}.parquet"
        one.parent.mkdir(exist_ok=True)
        rows.toPandas().to_parquet(one, coerce_timestamps="us")
    files, folders = (getattr(jobs, name)(spark, str(tmp_path / kind)).toPandas() for kind in ("files", "folders"))
    assert len(files) and not compare(folders, files)
