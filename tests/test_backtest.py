"""The backtest on made-up bars: nothing looks ahead, and a signal that was planted is found."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators.asof import asof_matches
from marketlens.plans import backtest as BT
from marketlens.plans import features as FT

T0 = dt.datetime(2026, 1, 1)
SETTINGS = "token string, ticker string, label_move double, min_probability double, take_profit double, stop_loss double"


def bars(spark, rows):
    full = [(token, ts, c, c, c, c, v, 1) for token, ts, c, v in rows]
    return spark.createDataFrame(full, "token string, ts timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double, load_id bigint")


@pytest.fixture(scope="module")
def history(spark):
    """Calm and wild spells take turns, so that recent moves tell of the next ones."""
    rng, rows = random.Random(3), []
    for token, shift in (("BTC", 0), ("SOL", 7)):
        price = 100.0
        for i in range(700):
            price *= 1 + rng.choice((-1, 1)) * (0.03 if i // 25 % 2 else 0.001) * rng.random()
            if rng.random() > 0.02:
                rows.append((token, T0 + dt.timedelta(hours=i, minutes=shift), price, rng.random() + 1))
    return bars(spark, rows)


@pytest.fixture(scope="module")
def params(spark):
    return spark.createDataFrame([(t, f"{t}-USD", 0.015, 0.5, 0.05, 0.02) for t in ("BTC", "SOL")], SETTINGS)


@pytest.mark.parametrize("range_rows", [1, 3, 1000])
def test_matches_equal_a_search_through_all_rows(spark, range_rows):
    rng = random.Random(range_rows)
    held, asked = (sorted({rng.randrange(200) for _ in range(n)}) for n in (12, 60))

    def frame(seconds):
        return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), s) for s in seconds], "ts timestamp_ntz, s int")

    for look_ahead in (True, False):
        got = asof_matches(frame(asked + asked), frame(held), "ts", ["s"], "m", look_ahead, range_rows).collect()
        found = {int((r.ts - T0).total_seconds()): r.s for r in got}
        known = {t: held if look_ahead else [s for s in held if s <= t] for t in asked}
        assert len(got) == len(asked)
        assert found == {t: min(ss, key=lambda s: (abs(s - t), s), default=None) for t, ss in known.items()}


def test_features_equal_those_of_a_cut_history(spark, history, params):
    every = {(r.token, r.ts): r for r in FT.features_known_then(history, params, block_rows=200).collect()}
    sol = sorted(ts for token, ts in every if token == "SOL")
    for then in (sol[-1], sol[-60]):
        row = FT.inference_set(history.filter(F.col("ts") <= F.lit(then))).filter("token = 'SOL'").first()
        assert [every["SOL", then][c] for c in FT.FEATURES] == pytest.approx([row[c] for c in FT.FEATURES])
    unknown = sorted(ts for (token, ts), r in every.items() if token == "SOL" and r.label is None)
    assert unknown == sol[-3:]


def test_auc_counts_ordered_pairs(spark):
    rows = [("A", 0.1, 0), ("A", 0.4, 1), ("A", 0.4, 0), ("A", 0.8, 1), ("A", 0.9, None), ("B", 0.3, 1)]
    got = {r.token: r.auc for r in BT.auc_by_token(spark.createDataFrame(rows, "token string, probability double, label int")).collect()}
    assert got == {"A": 3.5 / 4, "B": None}


def test_backtest_finds_a_planted_signal_and_ignores_later_bars(spark, history, params, tmp_path):
    cutoff, until = T0 + dt.timedelta(hours=400), T0 + dt.timedelta(hours=600)
    settings = {"maxIter": 8}
    whole = BT.backtest(history, params, cutoff, str(tmp_path / "whole"), settings)
    cut = BT.backtest(history.filter(F.col("ts") < F.lit(until)), params, cutoff, str(tmp_path / "cut"), settings)
    assert all(r.auc > 0.65 for r in spark.read.parquet(whole["auc"]).collect())
    first, second = ({(r.token, r.ts): r.probability for r in spark.read.parquet(o["backtest"]).collect()} for o in (whole, cut))
    assert min(ts for _, ts in first) >= cutoff and len(second) > 300
    assert second == {k: p for k, p in first.items() if k[1] < until}
