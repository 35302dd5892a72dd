"""Folders of CSV bar files: one ``{TOKEN}_1h.csv`` per token, each with its own header.

Characters of a token that a file name can't hold, such as ``/`` and ``:``, stand in it as
``%XX``, and so do a percent sign and a leading dot or underscore.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.functions.parsing import parse_number
from marketlens.sources.bar_exports import export_fields


class AnchorFileMissing(RuntimeError):
    """The folder has no file for the anchor token, whose bars every feature needs."""


def _decoded(name: Column) -> Column:
    """``name`` with each ``%XX`` replaced; a plus sign stands for itself, and so does a stray percent sign."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def bar_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file in ``folder`` in the layout of landed exports, with their order.

    ``line_order`` sorts the lines of one file.  Long files are read in several pieces, so it
    is the place of the piece in the file, then the line's place in the piece.
    """
    name = _decoded(F.col("_metadata.file_path"))  # Spark encodes the whole path once more.
    lines = spark.read.text(os.path.join(folder, "*_1h.csv")).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_line"), "value")
    lines = lines.select("file_name", F.struct("_piece", "_line").alias("line_order"), "value")
    headers = lines.filter(F.col("line_order._piece") == 0).groupBy("file_name").agg(
        F.min_by("value", "line_order").alias("header"))
    fields = F.split("value", ",", -1)
    return lines.join(headers, "file_name").select(
        "file_name", "line_order", "header", *[F.get(fields, F.lit(i)).alias(f"c{i + 1}") for i in range(6)])


def read_bar_files(spark: SparkSession, folder: str, anchor: str = config.ANCHOR_TOKEN) -> DataFrame:
    """One typed bar per token and time from a folder of CSV files.

    The last line of a time wins; if its close is missing, the time has no bar.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{anchor}_1h.csv")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise AnchorFileMissing(f"no file {anchor}_1h.csv in {folder}")
    lines = bar_file_lines(spark, folder).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    raw = export_fields(lines.withColumnRenamed("line_order", "line_no"))
    # Stored times may have fractions of a second, which landed exports never have.
    time = F.regexp_replace(F.regexp_replace("raw_time", r"(Z|[+-]\d{2}:\d{2})\z", ""), "T", " ")
    numbers = ["open", "high", "low", "close", "volume"]
    bars = raw.select(_decoded(F.col("token")).alias("token"), time.try_cast("timestamp_ntz").alias("ts"), "line_no",
                      *[parse_number(f"raw_{c}").alias(c) for c in numbers]).filter(F.col("ts").isNotNull())
    last = bars.groupBy("token", "ts").agg(F.max_by(F.struct(*numbers), "line_no").alias("bar"))
    return last.select("token", "ts", "bar.*").filter(F.col("close").isNotNull())
