"""Landed provider CSV exports: one row per data line, fields named by the file's header.

Providers change the column order and names between files (Open and Close swapped,
``Date`` for ``Datetime``, no ``Volume``).  Each line is therefore read through its own
file's header, never by column position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_number, parse_wall_clock

_FIELD_COLUMNS = ("c1", "c2", "c3", "c4", "c5", "c6")
_TOKEN_FROM_FILE = r"([^/]+)_1h\.csv$"


def token_of_file(file_name: Column | str) -> Column:
    """Token named by an export path ``.../{TOKEN}_1h.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, _TOKEN_FROM_FILE, 1)


def _field(*names: str) -> Column:
    """The text of the first header field called one of ``names``, or NULL."""
    header = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(x))
    values = F.array(*[F.col(c) for c in _FIELD_COLUMNS])
    pos = F.greatest(*[F.array_position(header, n) for n in names]) if len(names) > 1 \
        else F.array_position(header, names[0])
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def export_fields(exports: DataFrame) -> DataFrame:
    """Name each line's raw fields by its own header (still text)."""
    return exports.select(
        "file_name", "exported_at", "line_no",
        token_of_file("file_name").alias("token"),
        _field("Datetime", "Date").alias("raw_time"),
        _field("Open").alias("raw_open"),
        _field("High").alias("raw_high"),
        _field("Low").alias("raw_low"),
        _field("Close").alias("raw_close"),
        _field("Volume").alias("raw_volume"),
    )


def read_bar_exports(exports: DataFrame) -> DataFrame:
    """Typed hourly bars from export lines; unparseable fields become NULL."""
    f = export_fields(exports)
    return f.select(
        "token",
        parse_wall_clock("raw_time").alias("ts"),
        parse_number("raw_open").alias("open"),
        parse_number("raw_high").alias("high"),
        parse_number("raw_low").alias("low"),
        parse_number("raw_close").alias("close"),
        parse_number("raw_volume").alias("volume"),
        "exported_at", "file_name", "line_no",
    )


def bar_export_rejects(exports: DataFrame) -> DataFrame:
    """Export lines whose time or close does not parse, with the reason and raw texts."""
    f = export_fields(exports).withColumn("ts", parse_wall_clock("raw_time")) \
        .withColumn("close", parse_number("raw_close"))
    return f.filter(F.col("ts").isNull() | F.col("close").isNull()).select(
        "file_name", "line_no", "token",
        F.when(F.col("ts").isNull(), F.lit("bad_time")).otherwise(F.lit("bad_close")).alias("reason"),
        "raw_time", "raw_close",
    )


def usable_export_bars(exports: DataFrame) -> DataFrame:
    """Parsed export bars with a time and a close: the rows an upsert may take."""
    return read_bar_exports(exports).filter(F.col("ts").isNotNull() & F.col("close").isNotNull())
