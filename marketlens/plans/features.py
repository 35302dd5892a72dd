"""Feature plans: the indicator frame, training rows, inference rows and filled history.

One plan computes every feature of every token:

    clean bars -> row numbers -> EMA (pandas fold per block) -> nearest-time join with
               the anchor's volatility -> blocks -> windows -> owned rows

Windows run per (token, block), so long series spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators import indicators as ind
from marketlens.operators.asof import asof_matches
from marketlens.operators.bars import clean_bars
from marketlens.operators.blocks import (BLOCK, DEFAULT_BLOCK_ROWS, DEFAULT_BUCKET_SECONDS, OWN, ROW,
                                         block_window, number_rows, owned, with_blocks)
from marketlens.operators.params import with_settings
from marketlens.session import written

FEATURES = list(config.FEATURES)


class AnchorMissing(RuntimeError):
    """The anchor token has no clean bars, so no feature can be computed."""


def anchor_series(clean: DataFrame, anchor: str = config.ANCHOR_TOKEN) -> DataFrame:
    return clean.filter(F.col("token") == F.lit(anchor))


def require_anchor(clean: DataFrame, anchor: str = config.ANCHOR_TOKEN) -> None:
    """Fail when the anchor has no clean rows (a one-row probe, pushed to the scan)."""
    if not anchor_series(clean, anchor).select("ts").limit(1).collect():
        raise AnchorMissing(f"anchor token {anchor!r} has no clean bars")


def anchor_volatility(clean: DataFrame, anchor: str = config.ANCHOR_TOKEN,
                      block_rows: int = DEFAULT_BLOCK_ROWS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Absolute 1-row and 3-row returns of the anchor's clean series.

    When ``clean`` already carries per-token row numbers they are reused: the anchor's
    numbers within its own token are the numbers of its own series.
    """
    if ROW in clean.columns:
        numbered = anchor_series(clean, anchor).select("token", "ts", "close", ROW)
    else:
        numbered = number_rows(anchor_series(clean, anchor).select("token", "ts", "close"),
                               bucket_seconds=bucket_seconds)
    b = with_blocks(numbered, block_rows, history=3)
    w = block_window()
    v = b.select("*", F.abs(ind.simple_return("close", w, 1)).alias("anchor_vol_1"),
                 F.abs(ind.simple_return("close", w, 3)).alias("anchor_vol_3"))
    return owned(v).select("ts", "anchor_vol_1", "anchor_vol_3")


def with_anchor(bars: DataFrame, anchor_vol: DataFrame, times: DataFrame | None = None,
                look_ahead: bool = True) -> DataFrame:
    """Each bar with the anchor volatility at the nearest anchor time (itself for the anchor).

    Without ``look_ahead``, at the newest anchor time that isn't later than the bar.  ``times``
    may give the bars' times where these are cheaper to read than ``bars``.
    """
    matches = asof_matches(bars if times is None else times, anchor_vol, on="ts",
                           payload=["anchor_vol_1", "anchor_vol_3"], match_time="anchor_ts", look_ahead=look_ahead)
    return bars.join(matches, "ts", "left")


def numbered_series(series: DataFrame, bucket_seconds: int, again: bool = True) -> DataFrame:
    """``series`` with its row numbers.

    Numbering reads the series twice, so it is written first and what lies behind it runs
    once.  With ``again`` the numbered rows are written too, for callers that read them often.
    """
    numbered = number_rows(written(series, "series"), bucket_seconds=bucket_seconds)
    return written(numbered, "numbered-series") if again else numbered


def indicator_frame(series: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS, future: int = 0,
                    extra_windows=None, ema: bool = True) -> DataFrame:
    """Returns, EMA, trend, bands, regime and volume ratio of an ordered bar series.

    ``series`` has one row per (token, ts), and may already carry its row numbers
    (column ``t``) and its EMA, which are then reused.  The result keeps the block
    columns, so callers can add more row windows before calling ``owned``.
    """
    numbered = series if ROW in series.columns else numbered_series(series, bucket_seconds, again=ema)
    if ema and "ema" not in numbered.columns:
        numbered = ind.with_ema(numbered, block_rows=block_rows)
    f = with_blocks(numbered, block_rows, history=config.FEATURE_HISTORY_ROWS, future=future)
    w = block_window()
    if ema:
        f = ind.with_trend(f)
    f = ind.with_returns(f, w)
    f = ind.with_bollinger(f, w)
    f = ind.with_volume_ratio(f, w)
    f = ind.with_volatility_regime(f, w)
    if extra_windows is not None:
        f = extra_windows(f, w)
    return f


def anchored_series(history: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS, check_anchor: bool = True,
                    look_ahead: bool = True) -> DataFrame:
    """Every clean bar of every token with its row number, EMA and anchor values.

    The numbered clean bars are written once to the checkpoint folder: the anchor series, both
    sides of the as-of join and the row blocks all read them, so the deduplicating shuffle of
    the history runs once instead of once per branch.  Jobs that need training and inference
    rows of the same bars write the result too, and give it to both in place of the history.
    """
    clean = numbered_series(clean_bars(history).select("token", "ts", "close", "volume"), bucket_seconds)
    if check_anchor:
        require_anchor(clean)
    av = anchor_volatility(clean, block_rows=block_rows, bucket_seconds=bucket_seconds)
    return with_anchor(ind.with_ema(clean, block_rows=block_rows), av, times=clean, look_ahead=look_ahead)


def feature_frame(history: DataFrame, params: DataFrame | None = None, label: bool = False,
                  block_rows: int = DEFAULT_BLOCK_ROWS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  check_anchor: bool = True, look_ahead: bool = True) -> DataFrame:
    """Every clean bar of every token with all indicators, anchor values and (optionally) label.

    Without ``look_ahead`` no feature of a bar depends on later bars, the anchor's included.

    Keeps the block columns; use ``owned`` to get one row per bar.  ``history`` may be an
    ``anchored_series``, which is then reused.
    """
    series = history if "anchor_vol_1" in history.columns else anchored_series(
        history, block_rows, bucket_seconds, check_anchor, look_ahead)
    if label:
        series = with_settings(series, params).withColumnRenamed("label_move", "move") \
            .drop("listed", "min_probability", "take_profit", "stop_loss")

    def label_window(df, w):
        return ind.with_forward_label(df, w) if label else df

    return indicator_frame(series, block_rows=block_rows, bucket_seconds=bucket_seconds,
                           future=config.LABEL_HORIZON if label else 0, extra_windows=label_window)


def training_set(history: DataFrame, params: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Labelled rows whose nine features come from the previous bar, complete rows only."""
    f = feature_frame(history, params, label=True, block_rows=block_rows, bucket_seconds=bucket_seconds)
    w = block_window()
    lagged = f.select("token", "ts", "close", "label", OWN, BLOCK, ROW,
                      *[F.lag(c, 1).over(w).alias(c) for c in FEATURES])
    out = owned(lagged).dropna(subset=FEATURES)
    return out.select("token", "ts", "close", *FEATURES, "label")


def _filled(frame: DataFrame, back: bool = True, carry: list[str] | None = None) -> DataFrame:
    """The features of a frame's own rows, forward-filled, and with ``back`` then back-filled.

    Forward fill runs within each block, then takes a carry from earlier blocks (a
    running scan over the small per-block summary); back fill uses each token's first
    non-NULL value.
    """
    rows = frame.filter(F.col(OWN)).select("token", BLOCK, ROW, "ts", "close", *(carry or []), *FEATURES)
    within = Window.partitionBy("token", BLOCK).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    ff = rows.select("token", BLOCK, ROW, "ts", "close", *(carry or []),
                     *[F.last(c, ignorenulls=True).over(within).alias(c) for c in FEATURES])
    last_nn = rows.groupBy("token", BLOCK).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ROW))).alias(c) for c in FEATURES])
    earlier = Window.partitionBy("token").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = last_nn.select("token", BLOCK, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_c_{c}")
                                             for c in FEATURES])
    j, sources = ff.join(before, ["token", BLOCK], "left"), ["", "_c_"]
    if back:
        j = j.join(rows.groupBy("token").agg(
            *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(ROW))).alias(f"_b_{c}") for c in FEATURES]),
            "token", "left")
        sources.append("_b_")
    return j.select("token", "ts", "close", *(carry or []),
                    *[F.coalesce(*[F.col(s + c) for s in sources]).cast("int" if c == "trend" else "double").alias(c)
                      for c in FEATURES])


def filled_features(history: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Unlagged features of every bar, forward-filled then back-filled within each token."""
    return _filled(feature_frame(history, block_rows=block_rows, bucket_seconds=bucket_seconds))


def features_known_then(history: DataFrame, params: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For every bar the features that ``inference_set`` gave when it was the newest, and its label.

    Only bars up to its own time count, so later bars change nothing but the label, which is NULL
    as long as the outcome is unknown.
    """
    f = feature_frame(history, params, label=True, block_rows=block_rows, bucket_seconds=bucket_seconds,
                      check_anchor=False, look_ahead=False)
    settled = F.lead("close", config.LABEL_HORIZON).over(block_window()).isNotNull()
    return _filled(f.withColumn("label", F.when(settled, F.col("label"))), back=False, carry=["label"])


def inference_set(history: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The newest bar of each token with each feature's latest non-NULL value (unlagged)."""
    f = owned(feature_frame(history, block_rows=block_rows, bucket_seconds=bucket_seconds))
    agg = f.groupBy("token").agg(
        F.max_by(F.struct("ts", "close"), ROW).alias("_last"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ROW))).alias(c) for c in FEATURES])
    return agg.select("token", "_last.ts", "_last.close", *FEATURES)


def minute_bar_features(minute_bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Returns, bands, regime and EMA over one-minute bars (windows count bars).

    The numbered bars are written once, so the resample behind them (a shuffle of every
    tick) runs once rather than again for the row-number counts.
    """
    series = numbered_series(minute_bars.select("token", "ts", "close", "volume"), bucket_seconds)
    f = owned(indicator_frame(series, block_rows=block_rows, bucket_seconds=bucket_seconds))
    return f.select("token", "ts", "close", "return_1", "return_12", "bb_position", "bb_bandwidth",
                    "volatility_regime", "ema")


def clean_series_indicators(history: DataFrame, ema: bool = True, params: DataFrame | None = None,
                            block_rows: int = DEFAULT_BLOCK_ROWS,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Indicators (and, given ``params``, forward labels) of every clean bar; no anchor needed."""
    series = clean_bars(history)
    label = params is not None
    if label:
        series = with_settings(series, params).withColumnRenamed("label_move", "move") \
            .drop("listed", "min_probability", "take_profit", "stop_loss")

    def label_window(df, w):
        return ind.with_forward_label(df, w) if label else df

    return owned(indicator_frame(series, block_rows=block_rows, bucket_seconds=bucket_seconds,
                                 future=config.LABEL_HORIZON if label else 0,
                                 extra_windows=label_window, ema=ema))


def feature_vectors(training: DataFrame) -> DataFrame:
    """The nine features of each training row as one array, in the model's order."""
    return training.select("token", "ts", "label",
                           F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
