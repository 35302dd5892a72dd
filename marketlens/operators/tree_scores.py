"""Score feature rows with saved boosted trees of any number of tokens, in one plan.

Saved models are read as tables.  Most are stored as leaves, one row each with the tests on its
path; of an MLlib pipeline the nodes, tree weights and feature order give the same.  Feature rows meet the leaves of their
token's model in one task, reach exactly one leaf in each tree, and the leaf values add up to the model's margin.
A long series is dealt over several tasks.  The plan is the same for ten models or ten thousand.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.operators.boosting import LEAVES
from marketlens.operators.models import saved_tokens
from marketlens.session import materialize, written
from marketlens.sources.sinks import any_file, version_path

FEATURES = list(config.FEATURES)

_NODES = ("treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
          "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>")
_WEIGHTS = "_1 int, _3 double"
_ORDER = "paramMap struct<inputCols: array<string>>"
_LEAVES = f"version int, token string, {LEAVES}"
_MODEL_FOLDER = r"version=(\d+)/token=([^/]+)/"


def _saved(spark: SparkSession, model_root: str, versions: list[int], part: str, schema: str,
           source: str) -> DataFrame:
    """One part of every model saved in ``versions``, with the model's version and token.

    Only files of these versions are listed and read. Unreadable ones are skipped.
    """
    patterns = [os.path.join(version_path(model_root, v), "token=*", part) for v in versions]
    patterns = [p for p in patterns if any_file(spark, p)]
    if not patterns:
        return spark.createDataFrame([], f"version int, token string, {schema}")
    path = F.col("_metadata.file_path")
    token = F.regexp_extract(path, _MODEL_FOLDER, 2)
    for _ in ("the path", "the folder's name"):
        # Both are percent-encoded, but a plus sign in them stands for itself.
        token = F.url_decode(F.replace(token, F.lit("+"), F.lit("%2B")))
    rows = spark.read.format(source).schema(schema).option("ignoreCorruptFiles", "true").load(patterns)
    return rows.select(F.regexp_extract(path, _MODEL_FOLDER, 1).cast("int").alias("version"),
                       token.alias("token"), "*")


def _stored_leaves(spark: SparkSession, model_root: str, versions: list[int]) -> DataFrame:
    return _saved(spark, model_root, versions, "part-*", f"features array<string>, {LEAVES}", "parquet")


def _pipeline_orders(spark: SparkSession, model_root: str, versions: list[int]) -> DataFrame:
    saved = _saved(spark, model_root, versions, "stages/0_*/metadata", _ORDER, "json")
    return saved.select("version", "token", F.col("paramMap.inputCols").alias("features")) \
        .filter(F.col("features").isNotNull())


def feature_orders(spark: SparkSession, model_root: str, versions: list[int]) -> DataFrame:
    """(version, token, features): the feature order that each saved model was trained with."""
    leaves = _stored_leaves(spark, model_root, versions).select("version", "token", "features").distinct()
    return leaves.unionByName(_pipeline_orders(spark, model_root, versions))


def _leaves_of_model(nodes: pd.DataFrame) -> pd.DataFrame:
    """The leaves of one model, or none when a part of it is missing."""
    first = nodes.iloc[0]
    weights = {w["tree"]: w["weight"] for w in first["weights"]}
    by_id = {(n.tree, n.id): n for n in nodes.itertuples()}
    order = [FEATURES.index(f) if f in FEATURES else None for f in first["features"]]
    leaves = []
    todo = [(tree, 0, []) for tree in weights]
    while todo:
        tree, node_id, tests = todo.pop()
        node = by_id.get((tree, node_id))
        if node is None:
            return pd.DataFrame(columns=["version", "token", "tests", "value"])
        if node.left < 0:
            leaves.append((first["version"], first["token"], tests, weights[tree] * node.prediction))
            continue
        for child, below in ((node.left, True), (node.right, False)):
            test = {"feature": order[node.feature], "most": node.most, "below": below}
            todo.append((tree, child, tests + [test]))
    return pd.DataFrame(leaves, columns=["version", "token", "tests", "value"])


def model_leaves(spark: SparkSession, model_root: str, versions: list[int]) -> DataFrame:
    """Every leaf of every readable model saved in ``versions``: the tests that lead to it and its weighted value."""
    model = ["version", "token"]
    nodes = _saved(spark, model_root, versions, "stages/1_*/data", _NODES, "parquet").select(
        *model, F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction",
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("most"))
    weights = _saved(spark, model_root, versions, "stages/1_*/treesMetadata", _WEIGHTS, "parquet").groupBy(*model).agg(
        F.collect_list(F.struct(F.col("_1").alias("tree"), F.col("_3").alias("weight"))).alias("weights"))
    whole = nodes.join(weights, model).join(_pipeline_orders(spark, model_root, versions), model)
    known = F.array(*[F.lit(c) for c in FEATURES])
    stored = _stored_leaves(spark, model_root, versions).select(*model, F.transform("tests", lambda t: F.struct(
        (F.array_position(known, F.get("features", t["feature"])) - 1).cast("int").alias("feature"),
        t["most"].alias("most"), t["below"].alias("below"))).alias("tests"), "value")
    return stored.unionByName(whole.groupBy(*model).applyInPandas(_leaves_of_model, _LEAVES))


# Rows of one token that a task scores together, and how many of them are tested against all leaves at once.
ROWS_PER_PART = 65_536
ROWS_AT_ONCE = 1_024


def _test_table(tests: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tests of all leaves as (feature, most, below), each with one row per leaf and one column per test.

    Shorter paths are filled up with tests that every row passes.
    """
    length = pc.fill_null(pc.list_value_length(tests), 0).to_numpy(zero_copy_only=False)
    leaf = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(leaf)) - np.repeat(length.cumsum() - length, length)
    shape = len(length), max(1, length.max())
    feature, most, below = np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape, bool)
    each = tests.flatten()
    asked, limit, side = (pc.struct_field(each, i) for i in range(3))
    feature[leaf, at] = pc.fill_null(asked, -1).to_numpy(zero_copy_only=False)
    most[leaf, at] = limit.to_numpy(zero_copy_only=False)
    below[leaf, at] = side.to_numpy(zero_copy_only=False)
    # No row passes a test of an unknown feature.
    unknown = feature < 0
    feature[unknown], most[unknown], below[unknown] = 0, np.inf, False
    return feature, most, below


def _with_margins(rows: pa.Table, leaves: pa.Table) -> pa.Table:
    """Rows of one token with the margin by one model; NULL without a model or with a missing feature."""
    values = np.column_stack([rows[c].to_numpy() for c in FEATURES])
    margin = np.full(len(values), np.nan)
    if leaves.num_rows and len(values):
        # In the order of their values, so that sums don't depend on how the leaves arrived.
        leaves = leaves.sort_by("value").combine_chunks()
        value = leaves["value"].to_numpy()
        feature, most, below = _test_table(leaves["tests"].combine_chunks())
        complete = np.flatnonzero(~np.isnan(values).any(1))
        for start in range(0, len(complete), ROWS_AT_ONCE):
            some = complete[start:start + ROWS_AT_ONCE]
            reached = np.ones((len(some), len(value)), bool)
            for f, m, b in zip(feature.T, most.T, below.T):
                reached &= (values[some][:, f] <= m) == b
            row, leaf = np.nonzero(reached)
            total = np.bincount(row, value[leaf], len(some))
            margin[some] = np.where(reached.any(1), total, np.nan)
    return rows.select(["token", "version", "ts", "close"]).append_column("_margin", pa.array(margin, from_pandas=True))


def score_versions(features: DataFrame, model_root: str, versions: list[int],
                   rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Class-1 probability of every feature row by its token's model in each of ``versions``.

    ``status`` is Ready where the version holds a model for the token, else Missing.  The
    probability is 0.0 without a readable model and for rows with a NULL or NaN feature.
    """
    spark = features.sparkSession
    held = spark.createDataFrame([(v, t) for v in versions for t in saved_tokens(spark, model_root, v)],
                                 "version int, token string").withColumn("status", F.lit("Ready"))
    rows = materialize(features.select("token", "ts", "close", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    parts = written(rows.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_part)).alias("_parts")),
                    "score-parts")
    model = ["token", "version", "_part"]
    asked = rows.join(parts, F.equal_null(rows["token"], parts["token"])).select(
        rows["*"], F.pmod(F.xxhash64("ts"), "_parts").alias("_part"),
        F.explode(F.array(*[F.lit(v) for v in versions]).cast("array<int>")).alias("version"))
    leaves = model_leaves(spark, model_root, versions).select("token", "version", "tests", "value").join(parts, "token") \
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    scored = asked.groupBy(*model).cogroup(leaves.groupBy(*model)).applyInArrow(
        _with_margins, "token string, version int, ts timestamp_ntz, close double, _margin double")
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("_margin")))
    return scored.join(held, ["version", "token"], "left").select(
        "token", "version", "ts", "close", F.coalesce("status", F.lit("Missing")).alias("status"),
        F.coalesce(probability, F.lit(0.0)).alias("probability"))
