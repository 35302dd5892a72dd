"""Missing hours, paper trades and the ranking of anchors on small tables built here."""

import datetime as dt
import random

import numpy as np

from marketlens.operators.gaps import missing_stretches
from marketlens.operators.leaders import rank_anchors
from marketlens.operators.trades import paper_trades

T0 = dt.datetime(2026, 11, 1)
OUTCOMES = ("id long, token string, created_at timestamp_ntz, price double, outcome string, exit_ts timestamp_ntz, "
            "exit_price double, trade_return double")


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_missing_hours_lie_between_bars(spark):
    rng = random.Random(1)
    held = {t: sorted(rng.sample(range(60), n)) for t, n in (("A", 40), ("B", 3), ("C", 60), ("D", 1))}
    rows = [(t, at(h)) for t, hours in held.items() for h in hours]
    found = missing_stretches(spark.createDataFrame(rows, "token string, ts timestamp_ntz"), at(49)).collect()
    missing = {(t, h) for t, hours in held.items() for h in range(hours[0], 50) if h not in hours}
    stretches = [(r.token, (r.first_hour - T0) // dt.timedelta(hours=1), r.n_hours) for r in found]
    assert sorted((t, h) for t, first, n in stretches for h in range(first, first + n)) == sorted(missing)
    assert all((t, first - 1) not in missing and (t, first + n) not in missing for t, first, n in stretches)
    assert all(r.last_hour - r.first_hour == dt.timedelta(hours=r.n_hours - 1) for r in found)


def test_one_position_per_token(spark):
    rows = [(1, "SOL", at(10), 5.0, "take_profit", at(12), 5.2, 0.03), (2, "SOL", at(11), 5.0, "take_profit", at(11), 5.2, 0.5),
            (3, "SOL", at(12), 5.0, "stop_loss", at(13), 4.9, -0.012), (4, "SOL", at(12), 5.0, "stop_loss", at(14), 4.9, -0.5),
            (5, "SOL", at(20), 5.0, "open", None, None, None), (6, "SOL", at(30), 5.0, "take_profit", at(31), 5.2, 0.1),
            (7, "ETH", at(1), float("nan"), "take_profit", at(2), 5.0, None), (8, "ETH", at(1), 2.0, "no_levels", None, None, None),
            (9, "ETH", at(3), 2.0, "take_profit", at(4), 3.0, 0.5)]
    trades = paper_trades(spark.createDataFrame(rows, OUTCOMES))
    found = {r.id: (r.trade_no, round(r.capital, 9), round(r.drawdown, 9)) for r in trades.collect()}
    assert found == {1: (1, 1.03, 0.0), 3: (2, 1.01764, 0.012), 5: (3, 1.01764, 0.012), 9: (1, 1.5, 0.0)}
    assert paper_trades(spark.createDataFrame([], OUTCOMES)).count() == 0


def test_the_leading_token_comes_first(spark):
    rng = np.random.default_rng(2)
    spells = rng.uniform(0, 0.05, 400)
    # LEAD moves an hour before the others do; FLAT never moves and FEW has too few hours.
    returns = {"LEAD": np.roll(spells, -1), "X": spells, "Y": spells * 0.5, "FLAT": spells * 0}
    rows = [(t, at(h), float(c)) for t, r in returns.items() for h, c in enumerate(np.cumprod(1 + r))]
    rows += [("FEW", at(h), 1.0 + h) for h in range(50)]
    ranked = rank_anchors(spark.createDataFrame(rows, "token string, ts timestamp_ntz, close double")).collect()
    assert [(r.token, r.n_tokens) for r in sorted(ranked, key=lambda r: r.place)][0] == ("LEAD", 2)
    assert {r.token: r.n_tokens for r in ranked} == {"LEAD": 2, "X": 2, "Y": 2}
