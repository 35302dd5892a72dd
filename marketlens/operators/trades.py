"""What a trader earns who follows the signals with one position per token at a time."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLED = ("take_profit", "stop_loss")
_COLUMNS = ["id", "token", "created_at", "outcome", "exit_ts", "trade_return"]


def _follow(batches):
    """Take each signal that comes once its token's last trade has ended.

    Signals arrive token by token in order; between batches only the open position is kept.
    """
    token = free_at = None
    number, capital, peak = 0, 1.0, 1.0
    for batch in batches:
        rows, found = [], batch.select(["token", "created_at", "outcome", "exit_ts", "trade_return"]).to_pydict()
        for i, (name, created, outcome, exit_ts, gain) in enumerate(zip(*found.values())):
            if name != token:
                token, free_at, number, capital, peak = name, created, 0, 1.0, 1.0
            if free_at is None or created < free_at:
                continue
            number, free_at = number + 1, exit_ts
            if outcome in SETTLED:
                capital *= 1 + gain
                peak = max(peak, capital)
            rows.append((i, number, capital, 1 - capital / peak))
        index, numbers, capitals, drawdowns = zip(*rows) if rows else ((), (), (), ())
        taken = batch.select(_COLUMNS).take(pa.array(index, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(numbers, pa.int64()), pa.array(capitals, pa.float64()),
             pa.array(drawdowns, pa.float64())], [*_COLUMNS, "trade_no", "capital", "drawdown"])


def paper_trades(outcomes: DataFrame) -> DataFrame:
    """The signals of ``outcomes`` that a trader with one position per token takes.

    Signals without levels or with an unusable price are ignored.  A trade that never settles
    blocks its token from then on.  capital starts at 1 for each token; drawdown is the loss
    since its highest value.  Each trade depends on the one before, so one task reads a token's
    signals in order, but holds only a batch of them.
    """
    usable = outcomes.filter((F.col("outcome") != "no_levels") & (F.col("price") > 0)
                             & (F.col("price") < F.lit(float("inf"))))
    ordered = usable.select(*_COLUMNS).repartition("token").sortWithinPartitions("token", "created_at", "id")
    return ordered.mapInArrow(
        _follow, "id bigint, token string, created_at timestamp_ntz, outcome string, exit_ts timestamp_ntz, "
                 "trade_return double, trade_no bigint, capital double, drawdown double",
    ).select("id", "token", "trade_no", "created_at", "outcome", "exit_ts", "trade_return", "capital", "drawdown")
