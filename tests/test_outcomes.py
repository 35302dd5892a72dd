"""Signals settle at the first later trade that reaches a level, whatever day that is."""

import datetime as dt

from marketlens.operators.outcomes import signal_outcomes
from marketlens.operators.trades import paper_trades

T0 = dt.datetime(2026, 1, 1, 10, 30)
LOG = ("id long, token string, price double, probability double, signal_status string, take_profit double, "
       "stop_loss double, created_at timestamp_ntz")
TICKS = "tick_id long, ticker string, ts timestamp_ntz, price double, size double, received_at timestamp"


def settle(spark, signals, trades):
    log = [(i, "SOL", p, 60.0, status, take, stop, T0) for i, (p, status, take, stop) in enumerate(signals)]
    ticks = [(i, "SOL-USD", T0 + dt.timedelta(minutes=m), p, 1.0, T0) for i, (m, p) in enumerate(trades)]
    out = signal_outcomes(spark.createDataFrame(log, LOG), spark.createDataFrame(ticks + ticks[:2], TICKS))
    return {r.id: (r.outcome, r.exit_price, r.trade_return and round(r.trade_return, 9)) for r in out.collect()}


def test_first_level_reached(spark):
    nan = float("nan")
    signals = [(100.0, "LONG", 103.0, 98.8), (100.0, "LONG", 104.0, None), (100.0, "LONG", None, nan),
               (100.0, "LONG", 200.0, 1.0), (0.0, "LONG", 103.0, 98.8), (100.0, "Wait & See", 103.0, 98.8),
               (100.0, "LONG", 98.0, 99.0), (100.0, "LONG", 150.0, 2.0)]
    # The trade at the signal's own time and the unusable prices don't count.
    trades = [(0, 500.0), (1, 102.0), (2, nan), (3, 0.0), (4, 98.5), (200, 104.0), (5000, 150.0), (5001, 2.0)]
    assert settle(spark, signals, trades) == {
        0: ("stop_loss", 98.5, -0.015), 1: ("take_profit", 104.0, 0.04), 2: ("no_levels", None, None),
        3: ("open", None, None), 4: ("stop_loss", 98.5, None), 6: ("take_profit", 102.0, 0.02),
        7: ("take_profit", 150.0, 0.5)}


def test_trades_are_not_shuffled_by_their_id(spark, capsys):
    outcomes = signal_outcomes(spark.createDataFrame([], LOG), spark.createDataFrame([], TICKS))
    for found in (outcomes, paper_trades(outcomes)):
        found.explain()
        assert "hashpartitioning(tick_id" not in capsys.readouterr().out


def test_trades_pass_the_signals_without_a_sort(spark, capsys):
    found = signal_outcomes(spark.createDataFrame([], LOG), spark.createDataFrame([], TICKS))
    found.explain()
    assert capsys.readouterr().out.count("ShuffledHashJoin") == 2


def test_first_trade_within_busy_minutes(spark):
    # Made-up trades every five seconds; only some reach a level, the last two at the same moment.
    trades = [(s / 60, 100.0) for s in range(5, 7200, 5)] + [(0.5, 103.5), (61.25, 98.0), (61.25, 97.0)]
    signals = [(100.0, "LONG", 103.0, 98.8), (100.0, "LONG", 104.0, 98.8), (100.0, "LONG", 104.0, 97.5)]
    assert settle(spark, signals, trades) == {
        0: ("take_profit", 103.5, 0.035), 1: ("stop_loss", 98.0, -0.02), 2: ("stop_loss", 97.0, -0.03)}
