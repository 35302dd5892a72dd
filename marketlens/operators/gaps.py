"""Hours without a bar, to be requested again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.blocks import ROW, number_rows
from marketlens.session import materialize


def missing_stretches(bars: DataFrame, last_hour: dt.datetime) -> DataFrame:
    """Each unbroken stretch of hours without a bar, from a token's first bar to ``last_hour``.

    ``bars`` has one row for each token and full hour.  Returns token, first_hour, last_hour and
    n_hours.  Only bars beside a gap are put in order: a token's n-th bar before a gap belongs to
    its n-th bar after one, so no task needs a whole series.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.lit(last_hour).cast("timestamp_ntz")
    hours = materialize(bars.filter(F.col("ts") <= last).select("token", "ts"))
    # The hour after the last one closes a gap that is still open.
    closing = hours.select("token").distinct().withColumn("ts", last + hour)
    closed = hours.unionByName(closing)
    before = hours.join(closed.withColumn("ts", F.col("ts") - hour), ["token", "ts"], "left_anti")
    after = closed.join(hours.withColumn("ts", F.col("ts") + hour), ["token", "ts"], "left_anti")
    starts = number_rows(before).select("token", (F.col("ts") + hour).alias("first_hour"), ROW)
    # A token's first bar has none before it either, so the bars after gaps count from 1.
    ends = number_rows(after).select("token", (F.col("ts") - hour).alias("last_hour"), (F.col(ROW) - 1).alias(ROW))
    return starts.join(ends, ["token", ROW]).select(
        "token", "first_hour", "last_hour",
        (F.timestamp_diff("HOUR", "first_hour", "last_hour") + 1).alias("n_hours"))
