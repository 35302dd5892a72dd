"""Session helpers: building a session and finding a shared folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlens") -> SparkSession:
    """A session with adaptive execution, UTC wall clock and the UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and must be on shared storage.  Only when
    it is unset (a local session, as in tests) is a fresh local folder chosen.
    """
    base = spark.conf.get(_CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_CONF} to shared storage: executors can't see local folders")
        base = tempfile.mkdtemp(prefix="marketlens-ckpt-")
        spark.conf.set(_CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back (lineage cut).

    Used where a plan reads the same expensive intermediate from several branches, and
    where a lost executor should recompute from the written copy, not from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "marketlens", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike ``materialize``, the result forgets the size estimates of the plan behind it.
    A loop that joins its own last result needs that, as the estimates multiply on each pass.
    """
    path = os.path.join(new_workspace(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
