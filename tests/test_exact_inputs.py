"""Inputs that are almost right: text after JSON, stray elements, line ends, equal closes."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens import session
from marketlens.functions import parsing
from marketlens.operators import indicators, models
from marketlens.plans import modeling
from marketlens.sources import articles, sinks


def _responses(spark, bodies):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, at, "en", b) for i, b in enumerate(bodies)],
                                 "response_id long, fetched_at timestamp_ntz, lang string, body string")


def test_whole_bodies_and_single_elements(spark):
    # Made-up response bodies.
    df = _responses(spark, ['{"articles":[{"title":"a"}]} garbage', '{"articles":["z",{"title":"b"}]}',
                            '{"status":"error"}', '{"articles":[', None, '{"articles":[]},{"articles":[]}',
                            "{'articles':[{'title':'a'}]}", '{"articles":[{"title":"a"}]}] garbage',
                            '{"articles":[]}, 7] garbage', ""])
    rows = articles.parse_article_responses(df).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position, r.title) for r in rows] == [(1, 0, None), (1, 1, "b")]
    reasons = {r.response_id: (r.reason, r.status) for r in articles.article_parse_rejects(df).collect()}
    assert reasons == {0: ("bad_json", None), 2: ("no_articles", "error"), 3: ("bad_json", None),
                       4: ("null_body", None), **{i: ("bad_json", None) for i in range(5, 10)}}


def test_a_line_end_is_not_part_of_a_time(spark):
    df = spark.createDataFrame([("2026-01-02T03:04:05Z\n",), ("2026-01-02T03:04:05Z",)], "t string")
    rows = df.select(parsing.parse_published("t", F.lit(None).cast("timestamp_ntz")).alias("strict"),
                     parsing.parse_wall_clock("t").alias("clock")).collect()
    assert rows[0] == (None, None) and rows[1].strict == rows[1].clock == dt.datetime(2026, 1, 2, 3, 4, 5)


def test_equal_closes_lie_at_zero(spark):
    df = spark.createDataFrame([("A", i, 62190.53) for i in range(40)], "token string, i int, close double")
    bands = indicators.with_bollinger(df, Window.partitionBy("token").orderBy("i")).filter("ma is not null")
    assert {(r.std, r.bb_position) for r in bands.collect()} == {(0.0, 0.0)}


def test_unfinished_model_versions_are_passed_over(spark, tmp_path):
    root = str(tmp_path)
    for version, done in ((1, True), (2, False)):
        path = sinks.version_path(root, version)
        (tmp_path / path.rsplit("/", 1)[1] / "token=AAAA").mkdir(parents=True)
        if done:
            sinks.mark_done(spark, path)
    assert models.latest_version(spark, root) == 1
    assert sinks.next_version(spark, root) == 3
    # The saved model is an empty folder, so it can't be read and its token scores 0.0.
    row = spark.createDataFrame([("AAAA", dt.datetime(2026, 1, 1), 5.0) + (1.0,) * 9], "token string, "
                                "ts timestamp_ntz, close double, " + ", ".join(f"{c} double" for c in models.FEATURES))
    assert [r.probability for r in modeling.score_latest(spark, row, root).collect()] == [0.0]


def test_clusters_need_a_shared_folder(spark, monkeypatch):
    class Elsewhere:
        sparkContext = type("Context", (), {"master": "yarn"})
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})

    with pytest.raises(ValueError, match="shared storage"):
        session.ensure_checkpoint_dir(Elsewhere)
