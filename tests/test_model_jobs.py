"""Jobs that train and use models, on made-up bars of many tokens stored as tables of several files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import config, jobs, schemas
from marketlens.operators import bars as bar_operators
from marketlens.operators.bars import clean_bars
from marketlens.plans import features

TOKENS = ["BTC"] + [f"T{i}" for i in range(11)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    first = F.lit(config.RUN_AS_OF - dt.timedelta(hours=201)).cast("timestamp_ntz")
    close = F.lit(100.0) + F.pmod(F.xxhash64("token", "i"), F.lit(700)) / 100
    bars = spark.createDataFrame([(t,) for t in TOKENS], "token string").crossJoin(spark.range(200).toDF("i")).select(
        "token", F.timestamp_add("HOUR", F.col("i").cast("int"), first).alias("ts"),
        *[close.alias(c) for c in ("open", "high", "low", "close")], F.lit(1.0).alias("volume"),
        F.lit(1).cast("long").alias("load_id"))
    rows = {"bar_history": bars, "token_params": spark.createDataFrame(
        [(t, f"{t}-USD", 0.03, 0.5, 0.03, 0.01) for t in (*TOKENS, "NONE")], schemas.TOKEN_PARAMS)}
    for name in ("bar_history", "token_params", "bar_exports", "signal_log", "alert_outbox"):
        table = rows[name] if name in rows else spark.createDataFrame([], schemas.TABLES[name])
        table.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def run(spark, name, tables):
    """The rows of a job by token; the number of its Spark jobs must not follow that of the tokens."""
    spark.sparkContext.setJobGroup(name, "counted by the test")
    rows = getattr(jobs, name)(spark, tables).collect()
    count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count < 250
    return {r.token: r for r in rows}


@pytest.fixture
def cleaned(monkeypatch):
    """The histories that a job has cleaned."""
    histories = []
    for module in (bar_operators, features):
        monkeypatch.setattr(module, "clean_bars", lambda history: histories.append(history) or clean_bars(history))
    return histories


def test_status_of_many_tokens(spark, tables, cleaned):
    found = run(spark, "model_status", tables)
    assert len(cleaned) == 1  # training and the list of tokens share the clean bars
    assert {t: r.status for t, r in found.items()} == {t: "Ready" for t in TOKENS} | {"NONE": "Missing"}
    assert {tuple(r.features) for r in found.values()} == {config.FEATURES}


def test_newest_scores_of_many_tokens(spark, tables):
    found = run(spark, "score_latest", tables)
    assert set(found) == set(TOKENS) and all(0 < r.probability < 1 for r in found.values())


def check_scan(found):
    assert set(found) == set(TOKENS)
    for r in found.values():
        assert r.bar_ts == config.RUN_AS_OF - dt.timedelta(hours=2) and 0 < r.probability < 100
        assert (r.take_profit is not None) == (r.signal_status == "LONG")


def test_scan_of_many_tokens(spark, tables):
    check_scan(run(spark, "scan_signals", tables))


def test_batch_run_over_many_tokens(spark, tables, monkeypatch):
    cleaned = []
    monkeypatch.setattr(features, "clean_bars", lambda history: cleaned.append(history) or clean_bars(history))
    check_scan(run(spark, "batch_run", tables))
    assert len(cleaned) == 1  # training and scoring share the prepared bars
