"""Per-token boosted-tree training on bars with a planted, learnable signal.

The bars are made up for the test: calm and volatile stretches of 50 bars alternate,
so the previous bar's band width and returns predict whether the close moves by the
label threshold within three bars.
"""

import datetime as dt
import os

import numpy as np

import pytest
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators import boosting
from marketlens.operators import models as M
from marketlens.plans import features as FT
from marketlens.plans import modeling as MD

T0 = dt.datetime(2024, 1, 1)


def planted_history(spark, n=800, seed=7):
    rng = np.random.default_rng(seed)
    rows, close = [], 100.0
    for i in range(n):
        vol = 0.02 if (i // 50) % 2 else 0.0005
        close *= 1.0 + rng.normal(0.0, vol)
        ts = T0 + dt.timedelta(hours=i)
        rows.append(("BTC", ts, close, close, close, close, 1.0 + i % 7, 1))
    # A short series that cannot be trained (fewer than 100 rows).
    rows += [("SOL", T0 + dt.timedelta(hours=i), 20.0 + i, 20.0 + i, 20.0 + i, 20.0 + i, 1.0, 1) for i in range(40)]
    return spark.createDataFrame(rows, "token string, ts timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double, load_id bigint")


def test_training_learns_planted_signal(spark, tmp_path):
    params = spark.createDataFrame([("BTC", "BTC-USD", 0.01, 0.52, 0.03, 0.012)],
                                   "token string, ticker string, label_move double, min_probability double, "
                                   "take_profit double, stop_loss double")
    training = FT.training_set(planted_history(spark), params)
    root, work = str(tmp_path / "models"), str(tmp_path / "work")
    report, version = MD.train_models(spark, training, root, work)
    rows = {r.token: r for r in report.collect()}
    assert set(rows) == {"BTC"} and version == 1
    btc = rows["BTC"]
    assert btc.n_train + btc.n_test == training.filter("token = 'BTC'").count()
    assert btc.test_auc > 0.75
    assert os.path.isdir(M.model_path(root, version, "BTC"))
    assert spark.read.parquet(os.path.join(work, "class_balance")).count() == 1
    status = {r.token: r.status for r in MD.model_status(spark, training.select("token"), root).collect()}
    assert status == {"BTC": "Ready", "SOL": "Missing"}
    scored = MD.score_latest(spark, FT.inference_set(planted_history(spark)), root)
    probs = {r.token: r.probability for r in scored.collect()}
    assert 0.0 <= probs["BTC"] <= 1.0 and probs["SOL"] == 0.0


@pytest.fixture(scope="module")
def two_kinds(spark):
    """Prepared rows of two tokens, of which only the first one's labels follow from the features."""
    values = [F.round(F.rand(i), 2).alias(c) for i, c in enumerate(M.FEATURES)]
    rows = spark.range(600).select("id", *values).crossJoin(
        spark.createDataFrame([("A+B é%2B",), ("007",)], "token string"))
    planted = (F.col("return_1") + F.col("return_3") > 1) & (F.col("token") != "007") | \
        (F.rand(99) > 0.5) & (F.col("token") == "007")
    return rows.withColumn("ts", F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(T0).cast("timestamp_ntz"))) \
        .withColumn("close", F.lit(1.0)).withColumn("weight", F.lit(1.0)).withColumn("label", planted.cast("int")) \
        .withColumn("split", F.when(F.col("id") % 4 == 0, "test").otherwise("train")).localCheckpoint()


def fitted(spark, rows, root, **how):
    tokens = {t: (450, 150) for t in ("A+B é%2B", "007")}
    report = M.fit_token_models(spark, rows, tokens, root, 1, {"maxIter": 8}, **how).collect()
    scored = MD.score_latest(spark, rows, root).collect()
    return {r.token: r.test_auc for r in report}, {(r.token, r.ts): r.probability for r in scored}


def test_all_series_are_fitted_in_one_job_however_rows_are_dealt(spark, two_kinds, tmp_path):
    spark.sparkContext.setJobGroup("fit", "counted by the test")
    auc, scores = fitted(spark, two_kinds, str(tmp_path / "a"))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 40
    assert auc["A+B é%2B"] > 0.9 and 0.3 < auc["007"] < 0.7
    assert (auc, scores) == fitted(spark, two_kinds.repartition(7, "id"), str(tmp_path / "b"))


def test_a_series_too_long_for_a_task_is_spread_and_learns_the_same(spark, two_kinds, tmp_path):
    auc, scores = fitted(spark, two_kinds, str(tmp_path / "task"))
    spread_auc, spread = fitted(spark, two_kinds, str(tmp_path / "spread"), longest=100)
    assert spread_auc["A+B é%2B"] > 0.9 and set(scores) == set(spread)
    planted = [k for k in scores if k[0] != "007"]
    assert np.corrcoef([scores[k] for k in planted], [spread[k] for k in planted])[0, 1] > 0.9


def test_saved_leaves_give_the_margins_of_the_fit():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(len(M.FEATURES), 400)).round(1)
    label = (x[0] * x[1] > 0).astype(int)
    leaves, margin = boosting.grow(x, label, np.ones(400), np.arange(400) % 4 == 0, **config.GBT_PARAMS | {"maxIter": 5})
    got = np.zeros(400)
    for leaf in leaves.itertuples():
        reached = np.ones(400, dtype=bool)
        for t in leaf.tests:
            reached &= (x[t["feature"]] <= t["most"]) == t["below"]
        got += reached * leaf.value
    assert got == pytest.approx(margin)
