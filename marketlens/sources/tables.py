"""Read the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``{name}.parquet`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name, enforcing its declared schema.

    Parquet scans keep filter and column pruning, so callers select only what they use.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).ticks``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
