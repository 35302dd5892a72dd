"""Bar store sync: bootstrap missing tokens, refresh stale ones, keep current ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators.bars import bar_freshness, known_tokens, upsert_bars, BAR_COLUMNS
from marketlens.session import materialize
from marketlens.sources import change_sets, sinks
from marketlens.sources.bar_exports import bar_export_rejects, usable_export_bars

BAR_KEYS = ["token", "ts"]
STORE_DDL = ("token string, ts timestamp_ntz, open double, high double, low double, close double, "
             "volume double")


def sync_candidates(exports: DataFrame, freshness: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Export bars a token may take: 4 years when missing, 7 days when stale, none when current."""
    as_of_c = F.lit(as_of).cast("timestamp_ntz")
    boot = F.lit(as_of - dt.timedelta(days=config.BOOTSTRAP_DAYS)).cast("timestamp_ntz")
    refresh = F.lit(as_of - dt.timedelta(days=config.REFRESH_DAYS)).cast("timestamp_ntz")
    status = freshness.select("token", "status").filter(F.col("status") != "current")
    bars = usable_export_bars(exports).filter(F.col("ts") <= as_of_c)
    j = bars.join(status, "token", "inner")
    since = F.when(F.col("status") == "missing", boot).otherwise(refresh)
    return j.filter(F.col("ts") >= since).drop("status")


def sync_bar_store(history: DataFrame, exports: DataFrame, params: DataFrame,
                   as_of: dt.datetime = config.RUN_AS_OF) -> DataFrame:
    """The new bar store: stored rows merged with the candidate export rows."""
    fresh = bar_freshness(history, known_tokens(params, history, exports), as_of)
    cand = sync_candidates(exports, fresh, as_of)
    return upsert_bars(history, cand).select(*BAR_COLUMNS)


def run_sync(history: DataFrame, exports: DataFrame, params: DataFrame, out_dir: str,
             as_of: dt.datetime = config.RUN_AS_OF) -> dict[str, str]:
    """Write the quarantine of bad export lines and bring the bar store in ``out_dir`` up to date.

    The first run stores ``history`` merged with the exports.  Later runs go on from the stored
    bars, whatever ``history`` says, and write only the bars that their exports replace or add:
    a refresh of a week doesn't write years again.  ``stored_bars`` reads the result.

    The store is Parquet partitioned by token and sorted by time within files, so
    readers prune by token and the row windows see ordered input.
    """
    spark = exports.sparkSession
    rejects_root = os.path.join(out_dir, "bar_export_rejects")
    store_root = os.path.join(out_dir, "bar_store")
    rejects = sinks.write_version(bar_export_rejects(exports), rejects_root)
    last = change_sets.last_step(spark, store_root)
    if last is None:
        change_sets.write_whole(_laid_out(sync_bar_store(history, exports, params, as_of)), store_root, 0, ["token"])
    else:
        stored = stored_bars(spark, store_root)
        fresh = bar_freshness(stored, known_tokens(params, stored, exports), as_of)
        cand = materialize(sync_candidates(exports, fresh, as_of))
        replaced = stored.join(cand.select(*BAR_KEYS).distinct(), BAR_KEYS, "left_semi")
        changed = upsert_bars(replaced, cand).select(*BAR_COLUMNS)
        change_sets.write_changes(_laid_out(changed), store_root, last + 1, STORE_DDL, BAR_KEYS, ["token"])
    return {"rejects": rejects, "store": store_root}


def _laid_out(bars: DataFrame) -> DataFrame:
    """Bars in the order of the store; ranges split a hot token over several writers."""
    return bars.repartitionByRange("token", "ts").sortWithinPartitions("token", "ts")


def stored_bars(spark: SparkSession, store: str) -> DataFrame:
    """The bars of a store that ``run_sync`` keeps, with a load id so they can be merged again."""
    return change_sets.read_current(spark, store, STORE_DDL, BAR_KEYS).withColumn("load_id", F.lit(0).cast("long"))
