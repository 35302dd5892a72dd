"""Model jobs: prepare the weighted split, fit one model per token, report and score.

Preparation is written once as a table in the job's folder, cutting the feature lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators import models as M
from marketlens.operators.tree_scores import feature_orders, score_versions
from marketlens.session import written
from marketlens.sources import sinks

FEATURES = list(config.FEATURES)


def prepare_training(training: DataFrame, min_rows: int = config.MIN_TRAIN_ROWS) -> DataFrame:
    """Trainable tokens' rows with forced positives, class weights and the split.

    The training rows are written once first: the per-token aggregate, the split's
    counts and the rows themselves all read them.
    """
    return M.stratified_split(M.weighted_labels(written(training, "training-rows"), min_rows))


def train_models(spark: SparkSession, training: DataFrame, model_root: str, work_dir: str,
                 params: dict | None = None, min_rows: int = config.MIN_TRAIN_ROWS) -> tuple[DataFrame, int]:
    """Fit and save a new model version for every trainable token.

    Returns the (token, n_train, n_test, test_auc) report and the version number.  The
    class balance of each token is written beside the models.
    """
    prepared = prepare_training(training, min_rows)
    prepared_path = os.path.join(work_dir, "prepared_training")
    prepared = prepared.select("token", "ts", *FEATURES, "label", "weight", "split")
    prepared.write.parquet(prepared_path)
    stored = spark.read.schema(prepared.schema).parquet(prepared_path)
    M.class_balance(stored).write.parquet(os.path.join(work_dir, "class_balance"))
    counts = stored.groupBy("token").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                         F.count_if(F.col("split") == "test").alias("n_test")).collect()
    tokens = {r["token"]: (int(r["n_train"]), int(r["n_test"])) for r in counts}
    version = sinks.next_version(spark, model_root)
    report = M.fit_token_models(spark, stored, tokens, model_root, version, params)
    report_path = os.path.join(work_dir, "training_report")
    report.write.parquet(report_path)
    return spark.read.parquet(report_path), version


def model_status(spark: SparkSession, tokens: DataFrame, model_root: str) -> DataFrame:
    """Ready or Missing per token, with the feature order its model (or the default) uses."""
    newest = M.latest_version(spark, model_root)
    saved = feature_orders(spark, model_root, [] if newest is None else [newest]).select(
        "token", F.col("features").alias("_features"))
    default = F.array(*[F.lit(c) for c in FEATURES])
    j = tokens.select("token").distinct().join(saved, "token", "left")
    return j.select("token",
                    F.when(F.col("_features").isNotNull(), F.lit("Ready")).otherwise(F.lit("Missing")).alias("status"),
                    F.coalesce(F.col("_features"), default).alias("features"))


def score_latest(spark: SparkSession, inference: DataFrame, model_root: str) -> DataFrame:
    """Class-1 probability of each token's newest feature row (0.0 without a model)."""
    newest = M.latest_version(spark, model_root)
    if newest is None:
        return inference.select("token", "ts", "close", F.lit(0.0).alias("probability"))
    return score_versions(inference, model_root, [newest]).select("token", "ts", "close", "probability")


def model_scores(spark: SparkSession, inference: DataFrame, model_root: str) -> DataFrame:
    """Class-1 probability of each inference row by every complete saved version."""
    return score_versions(inference, model_root, sinks.list_versions(spark, model_root)).select(
        "token", "version", "ts", "close", "status", "probability")
