"""The prefix tree of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Totals over subtrees are rolled up in bands of
``BAND`` levels. Inside a band every node adds its values to its ancestors there, so that it
makes at most ``BAND`` rows. Then the completed totals of the band's topmost nodes go on to the
band above. The passes grow with the depth divided by ``BAND``, not with the depth.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: Levels of a band.
BAND = 64


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, from the root on, with the node it reaches there.

    ``path`` holds the nodes of the same band from the topmost to this one. A topmost node also
    has the path of its parent, as ``above``.
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    told = turns.filter("conv_id is not null").select("conv_id", "turn", *(
        F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    # Hashes tell turns and their places apart, so those of a prefix can be summed up by xor.
    hashed = told.withColumn("depth", F.row_number().over(ordered).cast("long")).select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"),
        *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(seed) for seed in ("a", "b")))
    ids = conversations.select("conv_id").union(turns.select("conv_id")).filter("conv_id is not null").distinct()
    none = F.lit(0).cast("long")
    roots = ids.select("conv_id", *(none.alias(c) for c in ("depth", "chars", "a", "b")))
    along = Window.partitionBy("conv_id").orderBy("depth")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    level = (F.col("depth") % BAND).cast("int")
    return (
        roots.union(hashed)
        .withColumn("node", F.struct(*(F.bit_xor(c).over(so_far).alias(c) for c in ("a", "b"))))
        .withColumn("near", F.collect_list("node").over(along.rowsBetween(-BAND, 0)))
        .select(
            "conv_id", "depth", "chars", "node", F.get("near", F.size("near") - 2).alias("parent"),
            F.slice("near", -(level + 1), level + 1).alias("path"),
            F.when((level == 0) & (F.col("depth") > 0), F.slice("near", 1, BAND)).alias("above"),
            F.lead("depth").over(along).isNull().alias("ends"))
    )


def _subtree_totals(nodes: DataFrame, deepest: int) -> DataFrame:
    """The sums of leaves and saved over each node's subtree, band by band from the deepest."""
    done, carried = None, None
    for band in range(deepest // BAND, -1, -1):
        own = nodes.filter(F.floor(F.col("depth") / BAND) == band)
        values = own.select("path", "leaves", "saved")
        if carried is not None:
            values = values.union(carried)
        totals = values.select(F.explode("path").alias("node"), "leaves", "saved").groupBy("node").agg(
            F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"))
        if band:
            totals = stored(totals, "band-totals")
            tops = own.filter("above is not null").select("node", "above")
            carried = totals.join(tops, "node").select("above", "n_leaves", "saved_chars")
        done = totals if done is None else done.union(totals)
    return done


def _digests(batches):
    """Hash the ids of each node, which come sorted; a node may span batches."""
    node, digest = None, None
    for batch in batches:
        found = []
        for a, b, conv in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv"))):
            if (a, b) != node:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256(conv.encode())
            else:
                digest.update(b"," + conv.encode())
        yield _digest_batch(found)
    if node is not None:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first, and equal ones by role and text. A null role or text is
    empty. ``conversations`` may list further conv_ids, such as those without turns. Rows without
    a conv_id are left out. Without any conversation there are no nodes.

    Returns a row per node: conv_id (the smallest of those that begin so), depth (its turns; the
    root has none), parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its subtree,
    itself included), saved_chars (over its subtree, the characters of last turns that all but
    one conversation share) and ends_sha256 (of the sorted conv_ids that end there, comma-joined).
    """
    steps = stored(_steps(turns, turns if conversations is None else conversations), "trie-steps")
    found = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "chars", "parent", "path", "above")))
    found = stored(found, "trie-nodes")
    children = found.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(
        found.join(children, "node", "left").fillna(0, ["n_children"])
        .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    ends = (
        steps.filter("ends").select("node.a", "node.b", "conv_id", F.col("conv_id").cast("string").alias("conv"))
        .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").select("a", "b", "conv")
        .mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string")
        .select(F.struct("a", "b").alias("node"), "ends_sha256"))
    whole = nodes.select("node", "parent", "conv_id", "depth", "n_convs", "n_children").join(
        _subtree_totals(nodes, deepest), "node").join(ends, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(whole, "trie-totals").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
