"""Training-set preparation and per-token boosted-tree models.

Class balance, forced positives, class weights and the stratified split are grouped
aggregations joined back on small per-token tables.  All tokens are fitted in one Spark job,
one task for each series.  A series too long for a task gets MLlib's
``Pipeline([VectorAssembler, GBTClassifier])``, which spreads its rows over many tasks.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators import boosting
from marketlens.operators.blocks import ROW, number_rows
from marketlens.session import new_workspace
from marketlens.sources.sinks import list_versions, mark_done, version_path

FEATURES = list(config.FEATURES)


def class_balance(training: DataFrame) -> DataFrame:
    """Negatives, positives and negatives/positives per token (NULL without positives)."""
    agg = training.groupBy("token").agg(F.count_if(F.col("label") == 0).alias("negatives"),
                                        F.count_if(F.col("label") == 1).alias("positives"))
    return agg.withColumn("ratio", F.try_divide(F.col("negatives").cast("double"),
                                                F.col("positives").cast("double")))


def trainable_tokens(training: DataFrame, min_rows: int = config.MIN_TRAIN_ROWS) -> DataFrame:
    """Training-row count per token and whether it reaches ``min_rows``."""
    return training.groupBy("token").agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("trainable", F.col("n_rows") >= F.lit(min_rows))


def force_positive_label(training: DataFrame) -> DataFrame:
    """A token without any positive label gets label 1 on its newest row (``forced``)."""
    per_token = training.groupBy("token").agg(F.max("label").alias("_any"), F.max("ts").alias("_newest"))
    j = training.join(per_token, "token")
    forced = (F.col("_any") == 0) & (F.col("ts") == F.col("_newest"))
    return j.withColumn("forced", forced) \
        .withColumn("label", F.when(forced, F.lit(1)).otherwise(F.col("label")).cast("int")) \
        .drop("_any", "_newest")


def class_weights(labelled: DataFrame) -> DataFrame:
    """Weight negatives/positives for label 1 (0.0 without negatives) and 1.0 for label 0."""
    bal = class_balance(labelled).select("token", "negatives", "positives")
    j = labelled.join(bal, "token")
    w = F.when(F.col("label") == 1,
               F.coalesce(F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")),
                          F.lit(0.0))).otherwise(F.lit(1.0))
    return j.withColumn("weight", w).drop("negatives", "positives")


def weighted_labels(training: DataFrame, min_rows: int | None = None) -> DataFrame:
    """Forced positives and class weights from one per-token aggregate and one join.

    Equal to ``class_weights(force_positive_label(training))``, with ``forced`` kept.
    The counts after forcing follow from the counts before it: a token without
    positives gains one positive (its newest row) and loses one negative.  With
    ``min_rows``, tokens with fewer training rows are dropped by the same join.
    """
    stats = training.groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("label") == 0).alias("_neg"),
        F.count_if(F.col("label") == 1).alias("_pos"),
        F.max("ts").alias("_newest"))
    if min_rows is not None:
        stats = stats.filter(F.col("_n") >= F.lit(int(min_rows)))
    j = training.join(stats, "token")
    none = F.col("_pos") == 0
    forced = none & (F.col("ts") == F.col("_newest"))
    neg = F.when(none, F.col("_neg") - 1).otherwise(F.col("_neg")).cast("double")
    pos = F.when(none, F.lit(1)).otherwise(F.col("_pos")).cast("double")
    label = F.when(forced, F.lit(1)).otherwise(F.col("label")).cast("int")
    return (j.withColumn("forced", forced).withColumn("label", label)
            .withColumn("weight", F.when(F.col("label") == 1, F.coalesce(F.try_divide(neg, pos), F.lit(0.0)))
                        .otherwise(F.lit(1.0)))
            .drop("_n", "_neg", "_pos", "_newest"))


def stratified_split(labelled: DataFrame, test_fraction: float = config.SPLIT_TEST_FRACTION,
                     seed: int = config.SPLIT_SEED) -> DataFrame:
    """Seeded split with exactly round(test_fraction * n) test rows per (token, label).

    Rows are ordered by a seeded hash of (token, ts); the hash's top bits bucket the
    numbering, so the exact per-group counts need no single-task window.  The result
    depends only on the rows and the seed, never on the cluster layout.
    """
    h = F.xxhash64(F.col("token"), F.col("ts"), F.lit(int(seed)))
    d = labelled.withColumn("_h", h)
    numbered = number_rows(d, key=["token", "label"], order=["_h", "ts"],
                           bucket=F.shiftright(F.col("_h"), 54))
    totals = d.groupBy("token", "label").agg(F.count(F.lit(1)).alias("_n"))
    j = numbered.join(totals, ["token", "label"])
    n_test = F.floor(F.col("_n") * F.lit(float(test_fraction)) + F.lit(0.5))
    split = F.when((F.col("_n") > 1) & (F.col(ROW) < n_test), F.lit("test")).otherwise(F.lit("train"))
    return j.withColumn("split", split).drop("_h", "_n", ROW)


def _pipeline(params: dict | None = None):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    p = dict(config.GBT_PARAMS)
    p.update(params or {})
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features_vec", handleInvalid="error"),
        GBTClassifier(featuresCol="features_vec", labelCol="label_d", weightCol="weight",
                      checkpointInterval=10, **p),
    ])


def model_path(model_root: str, version: int, token: str) -> str:
    """Folder of a token's model; special characters are written as Spark writes them in partition names."""
    name = "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^\x7f" or c < " " else c for c in token)
    return os.path.join(version_path(model_root, version), f"token={name}")


def _auc(scored: DataFrame) -> float | None:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    classes = scored.agg(F.count_distinct("label").alias("k")).first()["k"]
    if classes < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label_d",
                                       metricName="areaUnderROC")
    return float(ev.evaluate(scored))


ROWS_PER_FIT_PARTITION = 200_000
# Concurrent fits of long series.  Such a fit is a long chain of small Spark jobs, so running
# many at once keeps the executors busy.  Each fit's thread on the driver only waits on the JVM.
FIT_THREADS = 32
# Longest series that one task fits, over a hundred years of hourly bars.
ROWS_PER_SERIES_TASK = 1_000_000
FIT_TASKS = 1_000
REPORT = pa.schema({"token": pa.string(), "n_train": pa.int64(), "n_test": pa.int64(), "test_auc": pa.float64()})


def _fit_long_series(spark: SparkSession, rows: DataFrame, tokens: dict[str, tuple[int, int]], model_root: str,
                     version: int, params: dict | None) -> dict[str, float | None]:
    """Fit and save one MLlib pipeline per token; returns the AUC of each."""

    path = os.path.join(new_workspace(spark, "long-series"), "rows")
    rows.repartitionByRange("token", "ts").write.partitionBy("token").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)  # a fit reads only its own partition

    def one(token: str):
        n_train, n_test = tokens[token]
        parts = max(1, -(-n_train // ROWS_PER_FIT_PARTITION))
        own = rows.filter(F.col("token") == F.lit(token)).withColumn("label_d", F.col("label").cast("double"))
        train = own.filter(F.col("split") == "train").coalesce(parts)
        test = own.filter(F.col("split") == "test").coalesce(parts)
        model = _pipeline(params).fit(train)
        model.write().save(model_path(model_root, version, token))
        return token, _auc(model.transform(test)) if n_test else None

    with ThreadPoolExecutor(max_workers=max(1, min(FIT_THREADS, len(tokens)))) as pool:
        return dict(pool.map(one, sorted(tokens, key=lambda t: -tokens[t][0])))


def _fit_series(rows: DataFrame, n_series: int, params: dict | None) -> DataFrame:
    """(token, features, tests, value, test_auc): the leaves of one model per token, each fitted by one task."""
    settings = config.GBT_PARAMS | (params or {})

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ts")
        label, held_out = series["label"].to_numpy(), series["held_out"].to_numpy(dtype=bool)
        leaves, margin = boosting.grow(series[FEATURES].to_numpy(dtype=float).T, label,
                                       series["weight"].to_numpy(), held_out, **settings)
        auc = boosting.area_under_roc(margin[held_out], label[held_out])
        return leaves.assign(token=series["token"].iloc[0], features=[FEATURES] * len(leaves), test_auc=auc)[
            ["token", "features", "tests", "value", "test_auc"]]

    return rows.select("token", "ts", *FEATURES, "label", "weight", (F.col("split") == "test").alias("held_out")) \
        .repartition(max(1, min(n_series, FIT_TASKS)), "token").groupBy("token") \
        .applyInPandas(fit, f"token string, features array<string>, {boosting.LEAVES}, test_auc double")


def fit_token_models(spark: SparkSession, prepared: DataFrame, tokens: dict[str, tuple[int, int]],
                     model_root: str, version: int, params: dict | None = None,
                     longest: int = ROWS_PER_SERIES_TASK) -> DataFrame:
    """Fit, save and evaluate one model per token from a written, split and weighted table.

    ``prepared`` has columns of ``FEATURES``, ``label``, ``weight`` and ``split``; ``tokens`` maps
    each token to its (train, test) row counts.  Series of more than ``longest`` rows are stored by
    token and spread over many tasks.  Returns (token, n_train, n_test, test_auc).
    """
    folder = version_path(model_root, version)
    long = {t: n for t, n in tokens.items() if sum(n) > longest}
    auc = _fit_long_series(spark, prepared.filter(F.col("token").isin(list(long))), long, model_root, version,
                           params) if long else {}
    if len(long) < len(tokens):
        rows = prepared.filter(~F.col("token").isin(list(long))) if long else prepared
        _fit_series(rows, len(tokens) - len(long), params).write.mode("append").partitionBy("token").parquet(folder)
        saved = spark.read.schema("test_auc double, token string").option("basePath", folder).parquet(
            os.path.join(folder, "token=*", "part-*"))
        # Spark reads the folder of an empty token as NULL.
        auc |= {r["token"] or "": r["test_auc"] for r in saved.distinct().collect()}
    mark_done(spark, folder)
    report = [{"token": t, "n_train": n[0], "n_test": n[1], "test_auc": auc[t]} for t, n in tokens.items()]
    return spark.createDataFrame(pa.Table.from_pylist(report, REPORT))


def latest_version(spark: SparkSession, model_root: str) -> int | None:
    """Newest completely trained model version under ``model_root``, or None."""
    versions = list_versions(spark, model_root)
    return versions[-1] if versions else None


def saved_tokens(spark: SparkSession, model_root: str, version: int) -> list[str]:
    """Tokens that have a saved model in ``version``."""
    base = os.path.join(model_root, f"version={version:06d}")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return sorted(unquote(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(jvm_path)
                  if st.getPath().getName().startswith("token="))
