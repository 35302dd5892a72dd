"""Shared pieces: file stream sources, batch-keyed writes and running a stream to the end."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.sinks import exists, publish

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, or only those that match ``glob`` or lie in a folder that does."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Braces make a plain name a pattern too: Spark takes a path without one for a folder.
    return r.parquet(os.path.join(folder, f"{{{glob}}}") if glob else folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=N``, once.

    Each attempt writes to a folder of its own, which readers skip, and gets the batch's
    name when it is complete; files of an attempt that was stopped are never read.  A
    replayed batch sees the same input and the same earlier batches, so its output is the
    same and the first one stays.  The replay still runs the batch, without output, because
    a stateful stream commits its state only as its rows are read.
    """
    target = os.path.join(path, f"{BATCH}={int(batch_id)}")
    if exists(df.sparkSession, target):
        df.write.format("noop").mode("overwrite").save()
        return
    attempt = os.path.join(path, "_attempts", f"{int(batch_id)}-{uuid.uuid4().hex}")
    w = df.write.partitionBy(*partition_by) if partition_by else df.write
    w.parquet(attempt)
    publish(df.sparkSession, attempt, target)


def read_batches(spark: SparkSession, path: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all, or those with batch id below ``before``)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema_ddl + f", {BATCH} int")
    df = spark.read.schema(schema_ddl + f", {BATCH} int").parquet(path)
    return df if before is None else df.filter(F.col(BATCH) < F.lit(int(before)))


def run_available(writer, checkpoint: str):
    """Start a stream over everything available now, wait for it, return the query.

    The query keeps the progress report of every batch, so that counts over them are whole.
    """
    SparkSession.active().conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000000")
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def dropped_by_watermark(query) -> int:
    """Rows the query's stateful operators dropped as later than the watermark."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
