"""Scores read from saved trees equal those of the library that grew them."""

import datetime as dt
import pathlib

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from marketlens.operators import models as M
from marketlens.operators import tree_scores as TS
from marketlens.plans import modeling as MD
from marketlens.sources import sinks

T0 = dt.datetime(2026, 1, 1)
TOKENS = ["BTC", "A+B é%2B"]


@pytest.fixture(scope="module")
def rows(spark):
    values = [F.round(F.rand(i), 2).alias(c) for i, c in enumerate(M.FEATURES)]
    df = spark.range(300).select(F.col("id"), *values).crossJoin(spark.createDataFrame([(t,) for t in TOKENS], "token string"))
    start = F.lit(T0).cast("timestamp_ntz")
    return df.withColumn("ts", F.timestamp_add("HOUR", F.col("id").cast("int"), start)) \
        .withColumn("close", F.lit(1.0)).withColumn("weight", F.lit(1.0)) \
        .withColumn("label_d", (F.col("return_1") + F.col("return_3") > F.length("token") / 5).cast("double"))


@pytest.fixture(scope="module")
def saved(spark, rows, tmp_path_factory):
    """Two versions of a model for each token, and what each gives by the library itself."""
    root, expected = str(tmp_path_factory.mktemp("models")), {}
    for version, trees in ((1, 2), (2, 6)):
        for token in TOKENS:
            model = M._pipeline({"maxIter": trees}).fit(rows.filter(F.col("token") == token))
            model.write().save(M.model_path(root, version, token))
            got = model.transform(rows.filter(F.col("token") == token))
            for r in got.select("ts", vector_to_array("probability")[1].alias("p")).collect():
                expected[token, version, r.ts] = r.p
        sinks.mark_done(spark, sinks.version_path(root, version))
    return root, expected


def scores(spark, rows, root):
    return {(r.token, r.version, r.ts): r for r in MD.model_scores(spark, rows, root).collect()}


def test_scores_equal_the_library(spark, rows, saved):
    root, expected = saved
    got = scores(spark, rows, root)
    assert {k: r.probability for k, r in got.items()} == pytest.approx(expected, abs=1e-9)
    assert {r.status for r in got.values()} == {"Ready"}
    latest = MD.score_latest(spark, rows, root).collect()
    assert {(r.token, 2, r.ts): r.probability for r in latest} == pytest.approx(
        {k: p for k, p in expected.items() if k[1] == 2}, abs=1e-9)


def test_models_are_not_sent_to_every_task_and_long_series_are_dealt_out(spark, rows, saved, capsys):
    scored = TS.score_versions(rows, saved[0], [1, 2], rows_per_part=40)
    assert {(r.token, r.version, r.ts): r.probability for r in scored.collect()} == pytest.approx(saved[1], abs=1e-9)
    scored.explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "forall" not in plan


def test_rows_without_a_model_or_a_feature_score_zero(spark, rows, saved):
    few = rows.filter("id < 3").withColumn("trend", F.when(F.col("id") == 0, None)
                                           .when(F.col("id") == 1, float("nan")).otherwise(F.col("trend")))
    got = scores(spark, few.unionByName(few.filter("id = 2").withColumn("token", F.lit("NEW"))).distinct(), saved[0])
    assert len(got) == 14
    for (token, _, ts), r in got.items():
        assert r.status == ("Missing" if token == "NEW" else "Ready")
        assert (r.probability == 0.0) == (token == "NEW" or ts < T0 + dt.timedelta(hours=2))


def test_a_broken_model_affects_only_itself(spark, rows, saved):
    root, expected = saved
    nodes = next(pathlib.Path(M.model_path(root, 1, "BTC")).glob("stages/1_*/data/part-*"))
    nodes.with_name(f".{nodes.name}.crc").write_bytes(b"")
    nodes.write_bytes(b"deliberately corrupted for this test")
    got = scores(spark, rows.filter("id = 7"), root)
    assert len(got) == 4
    for key, r in got.items():
        assert r.probability == (0.0 if key[:2] == ("BTC", 1) else pytest.approx(expected[key], abs=1e-9))
