"""As-of joins by time: the nearest right row, or the newest that isn't later.

Spark has no public as-of join. This one looks up each different time of the left side once and
joins the answers back, so that many left rows at one time cost no more than one. The times of
both sides are cut into ranges of about equal row counts. Inside a range two running windows
find the right rows around each time; the last right row before a range and the first one after
it come from a summary with one row per range.

The right payload travels as one struct, so a matched row whose values are NULL still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import epoch_micros
from marketlens.session import materialize

#: Different times that one task orders on average.
RANGE_ROWS = 1 << 17


def asof_matches(times: DataFrame, right: DataFrame, on: str, payload: list[str], match_time: str,
                 look_ahead: bool = True, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per different time ``on`` of ``times`` with the right row that matches it.

    ``right`` has one row per time.  With ``look_ahead`` the nearest row matches, at equal
    distance the earlier one; without it, the newest row at or before the time.
    """
    row = F.struct(F.col(on).alias(match_time), *payload)
    held = right.select(on, row.alias("_r"), F.lit(False).alias("_asked"))
    asked = times.select(on).distinct().select(on, F.lit(None).cast(held.schema["_r"].dataType).alias("_r"),
                                               F.lit(True).alias("_asked"))
    marks = materialize(asked.union(held).filter(F.col(on).isNotNull()).groupBy(on).agg(
        F.first("_r", ignorenulls=True).alias("_r"), F.max("_asked").alias("_asked")))
    ranges = marks.count() // range_rows + 1
    if ranges > 1:
        # Written, because ranges cut anew for a second reader could differ.
        marks = materialize(marks.repartitionByRange(ranges, on).withColumn("_range", F.spark_partition_id()))
    else:
        marks = marks.withColumn("_range", F.lit(0))

    filled = F.when(F.col("_r").isNotNull(), F.col(on))
    summary = marks.groupBy("_range").agg(F.min_by("_r", filled).alias("_first"), F.max_by("_r", filled).alias("_last"))
    others = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    around = summary.select("_range", F.last("_last", ignorenulls=True).over(others).alias("_before"),
                            F.last("_first", ignorenulls=True).over(later).alias("_after"))

    within = Window.partitionBy("_range")
    up, down = (within.orderBy(o).rowsBetween(Window.unboundedPreceding, 0) for o in (F.asc(on), F.desc(on)))
    found = marks.select(on, "_range", "_asked", F.last("_r", ignorenulls=True).over(up).alias("_prev"),
                         F.last("_r", ignorenulls=True).over(down).alias("_next")) \
        .filter("_asked").join(around, "_range")
    prev, nxt = F.coalesce("_prev", "_before"), F.coalesce("_next", "_after")
    if look_ahead:
        t = epoch_micros(on)
        nearer = t - epoch_micros(prev[match_time]) <= epoch_micros(nxt[match_time]) - t
        match = F.when(nxt.isNull() | nearer, prev).otherwise(nxt)
    else:
        match = prev
    return found.select(on, match.alias("_m")).select(on, *[f"_m.{c}" for c in (match_time, *payload)])


def asof_nearest(left: DataFrame, right: DataFrame, on: str, payload: list[str], match_time: str,
                 range_rows: int = RANGE_ROWS) -> DataFrame:
    """Left rows with the payload of the right row nearest in ``on``, without a distance limit.

    ``right`` must have one row per ``on`` value.  ``match_time`` names the output column holding
    the matched right row's time; NULL when ``right`` is empty or ``on`` is NULL.
    """
    matches = asof_matches(left, right, on, payload, match_time, range_rows=range_rows)
    return left.join(matches, on, "left").select(*left.columns, match_time, *payload)
