"""Tables kept as one whole copy and the changes since, merged on reading.

    root/whole/step=N     all rows as of step N
    root/changes/step=N   the rows that step N added or replaced, each in full

A step writes only what it changes.  After ``MERGE_AFTER`` change sets the next step writes a
whole copy again, so reading stays bounded.  Every folder gets its name once it is complete, so
a stopped write leaves nothing that readers see.  Steps are whole numbers that grow.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources import sinks

STEP = "step"
MERGE_AFTER = 16


def steps(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    """The step of the newest whole copy, and the steps of the changes after it."""
    whole = sinks.list_numbered(spark, os.path.join(root, "whole"), STEP)
    newest = whole[-1] if whole else None
    changes = sinks.list_numbered(spark, os.path.join(root, "changes"), STEP)
    return newest, [n for n in changes if newest is None or n > newest]


def last_step(spark: SparkSession, root: str) -> int | None:
    """The newest step that the table holds, or None for a table not yet written."""
    whole, changes = steps(spark, root)
    return changes[-1] if changes else whole


def read_current(spark: SparkSession, root: str, schema: str, keys: list[str], only=None) -> DataFrame:
    """The table as of its last step: for each key, the row written last.

    ``only`` is an optional condition on the stored rows that holds for all or none of a key's
    rows, as one on key columns does; it reaches the files.
    """
    whole, changes = steps(spark, root)
    parts = []
    if whole is not None:
        path = os.path.join(root, "whole", f"{STEP}={whole}")
        parts.append(spark.read.schema(schema).parquet(path).withColumn(STEP, F.lit(whole).cast("long")))
    if changes:
        base = os.path.join(root, "changes")
        parts.append(spark.read.schema(f"{schema}, {STEP} long").option("basePath", base).parquet(
            *[os.path.join(base, f"{STEP}={n}") for n in changes]))
    if not parts:
        return spark.createDataFrame([], schema)
    parts = [p if only is None else p.filter(only) for p in parts]
    columns = StructType.fromDDL(schema).names
    if len(parts) == 1 and len(changes) < 2:
        return parts[0].select(*columns)  # A single set has one row for each key.
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rest = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), STEP).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def write_changes(changed: DataFrame, root: str, step: int, schema: str, keys: list[str],
                  partition_by: list[str] | None = None) -> None:
    """Store ``changed`` (one full row for each key) as ``step``; a step already stored stays."""
    spark = changed.sparkSession
    last = last_step(spark, root)
    if last is not None and step <= last:
        return
    _publish(changed, root, "changes", step, partition_by)
    if len(steps(spark, root)[1]) > MERGE_AFTER:
        _publish(read_current(spark, root, schema, keys), root, "whole", step, partition_by)


def write_whole(rows: DataFrame, root: str, step: int, partition_by: list[str] | None = None) -> None:
    """Store ``rows`` as the whole table as of ``step``."""
    _publish(rows, root, "whole", step, partition_by)


def _publish(rows: DataFrame, root: str, kind: str, step: int, partition_by: list[str] | None) -> None:
    attempt = os.path.join(root, kind, "_attempts", f"{step}-{uuid.uuid4().hex}")
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(attempt)
    sinks.publish(rows.sparkSession, attempt, os.path.join(root, kind, f"{STEP}={step}"))
