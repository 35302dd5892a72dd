"""Bar store operators: cleaning, upserts, freshness, tick resampling and flat bars.

All of them are hash aggregations on their keys, so Spark combines map-side before the
shuffle; no operator sorts a whole token on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import config
from marketlens.functions.parsing import epoch_micros, nan_to_null, token_of, truncate_ntz
from marketlens.sources.bar_exports import token_of_file

BAR_COLUMNS = ("token", "ts", "open", "high", "low", "close", "volume")
_NEG_INF = float("-inf")


def _desc_rank(c: Column) -> tuple[Column, Column]:
    """Two sort keys ranking NULL lowest and NaN highest (Spark orders NaN above numbers)."""
    return c.isNotNull(), F.coalesce(c, F.lit(_NEG_INF))


def store_arrival_key() -> Column:
    """Arrival order of stored rows: larger load_id, then larger close, then larger volume.

    Rows still tied are ordered by open, high and low (NULL lowest) so the pick is
    deterministic.
    """
    ranks = []
    for c in ("close", "volume", "open", "high", "low"):
        nn, v = _desc_rank(F.col(c))
        ranks += [nn.alias(f"{c}_nn"), v.alias(c)]
    return F.struct(F.coalesce(F.col("load_id"), F.lit(-1)).alias("load_id"), *ranks)


def latest_per_key(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """For each key keep the whole row with the largest ``order``; a partial aggregate."""
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_row.{c}").alias(c) for c in columns if c not in keys])


def clean_bars(history: DataFrame) -> DataFrame:
    """One clean bar per (token, ts): the latest write wins; unusable closes are dropped.

    A kept row with a NULL or NaN close is dropped outright; no older write replaces it.
    NaN volume becomes NULL.
    """
    # The arrival key holds all prices, so the largest key alone gives the row.
    latest = history.groupBy("token", "ts").agg(F.max(store_arrival_key()).alias("_row")).select(
        "token", "ts", *[F.when(F.col(f"_row.{c}_nn"), F.col(f"_row.{c}")).alias(c) for c in BAR_COLUMNS[2:]])
    return latest.filter(F.col("close").isNotNull() & ~F.isnan("close")) \
        .withColumn("volume", nan_to_null("volume")) \
        .select(*BAR_COLUMNS)


def upsert_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge stored bars with parsed export bars, the later arrival replacing the whole row.

    Every export row arrives after every stored row; exports order by ``exported_at``
    then ``line_no``.  Merging the output again with the same updates is a no-op, and
    exact repeats never add rows.
    """
    s = stored.select(*BAR_COLUMNS,
                      F.struct(F.lit(0).alias("src"),
                               F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz").alias("exported_at"),
                               F.lit(0).alias("line_no"),
                               store_arrival_key().alias("store")).alias("_arrival"),
                      F.lit("store").alias("source"))
    u = updates.select(*BAR_COLUMNS,
                       F.struct(F.lit(1).alias("src"),
                                F.col("exported_at"),
                                F.col("line_no"),
                                F.struct(F.lit(-1).cast("long").alias("load_id"),
                                         *[x for c in ("close", "volume", "open", "high", "low")
                                           for x in (F.lit(True).alias(f"{c}_nn"), F.lit(0.0).alias(c))])
                                .alias("store"))
                       .alias("_arrival"),
                       F.lit("export").alias("source"))
    merged = latest_per_key(s.unionByName(u), ["token", "ts"], F.col("_arrival"),
                            ["open", "high", "low", "close", "volume", "source"])
    return merged.withColumn("volume", nan_to_null("volume")) \
        .select(*BAR_COLUMNS, "source")


def known_tokens(params: DataFrame, history: DataFrame, exports: DataFrame) -> DataFrame:
    """Distinct tokens named by the parameters, the stored history or the export files."""
    return (params.select("token")
            .unionByName(history.select("token"))
            .unionByName(exports.select(token_of_file("file_name").alias("token")))
            .filter(F.col("token").isNotNull())
            .distinct())


def bar_freshness(history: DataFrame, tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per token: ``missing``, ``stale`` (newest bar over 2 hours old) or ``current``."""
    newest = history.groupBy("token").agg(F.max("ts").alias("newest_ts"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    age_micros = epoch_micros(as_of_col) - epoch_micros(F.col("newest_ts"))
    stale_micros = int(config.STALE_AFTER.total_seconds() * 1_000_000)
    return tokens.join(newest, "token", "left").select(
        "token", "newest_ts",
        (age_micros / F.lit(3_600_000_000.0)).alias("age_hours"),
        F.when(F.col("newest_ts").isNull(), F.lit("missing"))
        .when(age_micros > F.lit(stale_micros), F.lit("stale"))
        .otherwise(F.lit("current")).alias("status"),
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a usable price, each ``tick_id`` once (redelivered copies are identical).

    The dedup shuffles on ``tick_id``, which spreads evenly whatever the token skew.
    """
    priced = ticks.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    return priced.dropDuplicates(["tick_id"]).withColumn("token", token_of("ticker"))


def resample_ticks(ticks: DataFrame, seconds: int) -> DataFrame:
    """OHLCV bars of ``seconds`` length per token from distinct ticks, by event time."""
    t = distinct_ticks(ticks).withColumn("bar_ts", truncate_ntz("ts", seconds))
    order = F.struct("ts", "tick_id")
    bars = t.groupBy("token", "bar_ts").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return bars.select("token", F.col("bar_ts").alias("ts"), "open", "high", "low", "close",
                       "volume", "n_ticks")


def ticks_to_flat_bars(ticks: DataFrame) -> DataFrame:
    """One flat bar per distinct tick: all prices equal the tick price, volume 0."""
    t = distinct_ticks(ticks)
    return t.select("token", "ts", *[F.col("price").alias(c) for c in ("open", "high", "low", "close")],
                    F.lit(0.0).alias("volume"), "tick_id")


def history_as_store(history: DataFrame) -> DataFrame:
    """Stored history rows in the live store layout (no tick_id)."""
    return history.select(*BAR_COLUMNS, "load_id").withColumn("tick_id", F.lit(None).cast("long"))


def latest_tick_per_token(ticks: DataFrame) -> DataFrame:
    """The newest tick of each token by (ts, tick_id); arrival time does not matter."""
    t = distinct_ticks(ticks)
    row = F.struct("ts", "price", "tick_id")
    return t.groupBy("token").agg(F.max_by(row, F.struct("ts", "tick_id")).alias("r")) \
        .select("token", "r.ts", "r.price", "r.tick_id")


def resolve_tickers(ticks: DataFrame, params: DataFrame) -> DataFrame:
    """Each ticker seen in the ticks with its token and whether the parameters list it."""
    seen = ticks.groupBy("ticker").agg(F.count_distinct("tick_id").alias("n_ticks"))
    listed = params.select("ticker").distinct().withColumn("listed", F.lit(True))
    return seen.join(listed, "ticker", "left").select(
        "ticker", token_of("ticker").alias("token"),
        F.coalesce("listed", F.lit(False)).alias("listed"), "n_ticks")
