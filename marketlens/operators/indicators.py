"""Row-count indicators over an ordered series: returns, EMA, bands, regime, volume ratio.

Each function takes a window ordered by row number (see ``operators.blocks``) and adds
columns with built-in window functions.  Windows count rows, not elapsed time, and a
rolling statistic is NULL until its frame holds every row it needs.  The recursive EMA
has no window form; it runs as an Arrow-batched pandas fold per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import config
from marketlens.operators.blocks import BLOCK, DEFAULT_BLOCK_ROWS, OWN, ROW, with_blocks
from marketlens.session import written


def _frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def rolling_mean(c: str, w: WindowSpec, n: int) -> Column:
    """Mean of the last ``n`` rows; NULL unless all ``n`` values are present."""
    f = _frame(w, n)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def rolling_std(c: str, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation of the last ``n`` rows, with the same guard.

    Exactly 0 for equal values, which rounding in the mean would otherwise miss.
    """
    f = _frame(w, n)
    spread = F.when(F.min(c).over(f) == F.max(c).over(f), F.lit(0.0)).otherwise(F.stddev_samp(c).over(f))
    return F.when(F.count(c).over(f) == n, spread)


def simple_return(close: str, w: WindowSpec, n: int) -> Column:
    """``close[t]/close[t-n] - 1``; NULL without an earlier row or when it is 0."""
    return F.try_divide(F.col(close), F.lag(close, n).over(w)) - F.lit(1.0)


def with_returns(df: DataFrame, w: WindowSpec, periods=config.RETURN_PERIODS,
                 close: str = "close") -> DataFrame:
    return df.select("*", *[simple_return(close, w, n).alias(f"return_{n}") for n in periods])


def with_bollinger(df: DataFrame, w: WindowSpec, n: int = config.BAND_ROWS,
                   k: float = config.BAND_WIDTH_K, close: str = "close") -> DataFrame:
    """Twelve-row bands, band position (not clipped, 0 without any spread) and bandwidth."""
    eps = F.lit(config.EPS)
    df = df.select("*", rolling_mean(close, w, n).alias("ma"), rolling_std(close, w, n).alias("std"))
    upper = F.col("ma") + F.lit(k) * F.col("std")
    lower = F.col("ma") - F.lit(k) * F.col("std")
    return df.select(
        "*", upper.alias("bb_upper"), lower.alias("bb_lower"),
        F.when(F.col("std") == 0, F.lit(0.0))
        .otherwise((F.col(close) - lower) / (upper - lower + eps)).alias("bb_position"),
        ((upper - lower) / (F.col("ma") + eps)).alias("bb_bandwidth"),
    )


def with_volatility_regime(df: DataFrame, w: WindowSpec, n: int = config.REGIME_ROWS) -> DataFrame:
    """Bandwidth over its own ``n``-row mean; NULL until all ``n`` bandwidths exist."""
    mean = rolling_mean("bb_bandwidth", w, n)
    return df.withColumn("volatility_regime", F.col("bb_bandwidth") / (mean + F.lit(config.EPS)))


def with_volume_ratio(df: DataFrame, w: WindowSpec, n: int = config.VOLUME_ROWS) -> DataFrame:
    """Volume over its ``n``-row mean; constant 1.0 when the series has no volume column."""
    if "volume" not in df.columns:
        return df.withColumn("volume_ratio", F.lit(1.0))
    mean = rolling_mean("volume", w, n)
    return df.withColumn("volume_ratio", F.col("volume") / (mean + F.lit(config.EPS)))


def with_trend(df: DataFrame, close: str = "close", ema: str = "ema") -> DataFrame:
    """1 when the close is strictly above the EMA, else 0; no tolerance."""
    return df.withColumn("trend", F.when(F.col(close) > F.col(ema), 1).otherwise(0).cast("int"))


def with_forward_label(df: DataFrame, w: WindowSpec, move: str = "move",
                       horizon: int = config.LABEL_HORIZON, close: str = "close") -> DataFrame:
    """1 when ``|close[t+h] - close[t]| / close[t] >= move``; 0 without a future or at close 0."""
    ahead = F.lead(close, horizon).over(w)
    change = F.try_divide(F.abs(ahead - F.col(close)), F.col(close))
    return df.withColumn("label", F.when(change >= F.col(move), 1).otherwise(0).cast("int"))


def _fold(values: list, before: float, alpha: float) -> list:
    """The EMA after each of ``values``, given its value before them."""
    out = []
    for x in values:
        before = before + alpha * (x - before)
        out.append(before)
    return out


def _block_starts(rows: DataFrame, key: str, value: str, alpha: float, block_rows: int) -> DataFrame:
    """The EMA before the first row of each block: (key, block, start).

    Each block first guesses its start from the rows before it. Where the guess isn't the last
    value of the block before to the bit, the block runs again from that value,
    until all blocks agree. Guesses fail only after long flat stretches, so that few blocks run
    again; a flat stretch of n blocks takes up to n passes over these blocks.
    """
    schema = T.StructType([rows.schema[key], T.StructField(BLOCK, T.LongType()),
                           T.StructField("_start", T.DoubleType()), T.StructField("_end", T.DoubleType())])

    def guess(pdf):
        pdf = pdf.sort_values(ROW, kind="stable")
        lead = int((~pdf[OWN]).sum())
        values = pdf[value].tolist()
        ema = _fold(values, values[0], alpha)
        out = pdf[[key, BLOCK]].head(1).assign(_start=ema[lead - 1] if lead else None, _end=ema[-1])
        return out if lead < len(values) else out.head(0)

    def run_again(pdf):
        pdf = pdf.sort_values(ROW, kind="stable")
        start = pdf["_start"].iat[0]
        return pdf[[key, BLOCK]].head(1).assign(_start=start, _end=_fold(pdf[value].tolist(), start, alpha)[-1])

    guessed = with_blocks(rows, block_rows, history=config.EMA_WARMUP_ROWS).groupBy(key, BLOCK)
    known = written(guessed.applyInPandas(guess, schema), "ema-starts")
    while True:
        ends = known.select(key, (F.col(BLOCK) + 1).alias(BLOCK), F.col("_end").alias("_before"))
        wrong = written(known.join(ends, [key, BLOCK]).filter(~F.col("_before").eqNullSafe(F.col("_start")))
                        .select(key, BLOCK, F.col("_before").alias("_start")), "ema-wrong-starts")
        if wrong.isEmpty():
            return known.select(key, BLOCK, "_start")
        again = with_blocks(rows, block_rows).join(wrong, [key, BLOCK]).groupBy(key, BLOCK) \
            .applyInPandas(run_again, schema)
        known = written(known.join(wrong, [key, BLOCK], "left_anti").unionByName(again), "ema-starts")


def with_ema(numbered: DataFrame, key: str = "token", span: int = config.EMA_SPAN, value: str = "close",
             out: str = "ema", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Recursive EMA ``e[t] = e[t-1] + a*(x[t] - e[t-1])``, ``a = 2/(span+1)``, ``e[0] = x[0]``.

    ``numbered`` has row numbers ``t`` and should be stored, as it is read more than once.
    A pandas fold runs once per (key, block) from the value that the block before it ends on,
    so the result equals one pass over the whole series to the bit, at every block size.
    The update is written as ``e + a*(x - e)`` so that a constant series stays constant.
    """
    alpha = 2.0 / (span + 1.0)
    rows = numbered.select(key, ROW, value)
    last_row = rows.agg(F.max(ROW).alias("t")).first()["t"]
    blocks = numbered.withColumn(BLOCK, F.floor(F.col(ROW) / F.lit(int(block_rows))).cast("long"))
    if last_row is not None and last_row >= block_rows:
        blocks = blocks.join(_block_starts(rows, key, value, alpha, block_rows), [key, BLOCK], "left")
    else:
        blocks = blocks.withColumn("_start", F.lit(None).cast("double"))
    schema = T.StructType(list(numbered.schema.fields) + [T.StructField(out, T.DoubleType(), True)])

    def fold(pdf):
        pdf = pdf.sort_values(ROW, kind="stable")
        values = pdf[value].tolist()
        start = pdf["_start"].iat[0] if pdf[BLOCK].iat[0] else values[0]
        pdf[out] = _fold(values, start, alpha)
        return pdf[schema.names]

    return blocks.groupBy(key, BLOCK).applyInPandas(fold, schema)
