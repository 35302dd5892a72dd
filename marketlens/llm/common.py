"""Helpers that the corpus operators share: stored intermediates, words, positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import new_workspace

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows that one window partition of ``with_preceding_total`` holds on average.
ROWS_PER_CELL = 2_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Plans that use ``df`` several times then read the copy, also after executors are lost.
    Nothing reads the shuffle files of the write again, so Spark may remove them at its end.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/rows"
    earlier = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, earlier)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def with_preceding_total(rows: DataFrame, group: str, order: list[str], value: Column,
                         cells: Column) -> DataFrame:
    """Add ``before``: the total of ``value`` over all earlier rows of the same ``group``.

    The order within a group is a fixed pseudo-random one: rows fall into ``cells`` cells by
    the hash of ``order`` and are sorted by it inside their cell. No task sorts a whole
    group, so a group that holds most rows spreads over as many tasks as it has cells.
    ``group`` must not be null.
    """
    dealt = rows.withColumn("_value", value).withColumn(
        "_cell", F.pmod(F.xxhash64(F.lit("cell"), *order), F.greatest(cells.cast("long"), F.lit(1))))
    earlier_cells = Window.partitionBy(group).orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_cell").agg(F.sum("_value").alias("_cell_total"))
        .select(group, "_cell",
                F.coalesce(F.sum("_cell_total").over(earlier_cells), F.lit(0)).alias("_offset"))
        # Otherwise the join would deal all rows by the group alone, as this window did.
        .repartition(group, "_cell")
    )
    earlier_rows = Window.partitionBy(group, "_cell").orderBy(
        F.xxhash64(F.lit("row"), *order), *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .join(offsets, [group, "_cell"])
        .withColumn("before", F.col("_offset") + F.col("_inside"))
        .drop("_value", "_cell", "_offset", "_inside")
    )
