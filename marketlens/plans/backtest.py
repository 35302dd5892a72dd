"""Replay the signal scan over past bars, with models that saw none of them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.params import with_settings
from marketlens.operators.signals import decide
from marketlens.plans import features as FT
from marketlens.plans import modeling as MD
from marketlens.session import materialize


def auc_by_token(rows: DataFrame) -> DataFrame:
    """Area under the ROC curve of ``probability`` over each token's labelled rows.

    It is the share of (positive, negative) pairs that the probability orders rightly, ties
    counting half, and NULL for a token with labels of one kind only.
    """
    levels = rows.filter(F.col("label").isNotNull()).groupBy("token", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = Window.partitionBy("token").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    pairs = (F.sum("pos") * F.sum("neg")).cast("double")
    return ranked.groupBy("token").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.try_divide(F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)), pairs).alias("auc"))


def backtest(history: DataFrame, params: DataFrame, cutoff: dt.datetime, work_dir: str,
             model_params: dict | None = None) -> dict[str, str]:
    """Train on the bars before ``cutoff``, then score every later bar as if it were the newest.

    The models stay in ``work_dir``, where no live scan looks for them.  Returns the paths of the
    scored bars and of the AUC report.
    """
    spark = history.sparkSession
    at = F.lit(cutoff).cast("timestamp_ntz")
    training = FT.training_set(history.filter(F.col("ts") < at), params)
    model_root = os.path.join(work_dir, "backtest_models")
    MD.train_models(spark, training, model_root, work_dir, model_params)

    bars = materialize(FT.features_known_then(history, params).filter(F.col("ts") >= at))
    scored = MD.score_latest(spark, bars, model_root).select("token", "ts", "probability")
    rows = with_settings(bars.select("token", "ts", "close", "label").join(scored, ["token", "ts"]), params)
    out = {name: os.path.join(work_dir, name) for name in ("backtest", "auc")}
    rows.select("token", "ts", "close", "probability",
                decide(F.col("probability"), F.col("min_probability")).alias("signal_status"), "label") \
        .write.parquet(out["backtest"])
    auc_by_token(spark.read.parquet(out["backtest"])).write.parquet(out["auc"])
    return out
