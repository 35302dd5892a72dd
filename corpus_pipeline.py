"""Turn raw documents into balanced training shards, stage by stage.

Each stage is a function of (spark, docs, tables_dir) and works on all rows that the stage
before it kept. Its result is written as Parquet and read again for the next stage. All but
the last stage return rows with the columns of the documents. Up to the mix these include a
stored key for each row, so that rows without a doc_id and rows that share one stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.llm.decontaminate import find_passages
from marketlens.llm.host_quality import judge
from marketlens.llm.mixing import mix
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.sharding import assign_shards
from marketlens.sources.tables import read_table


#: Marks the column that tells apart all rows of a stage's input, whatever its name.
_MARK = {"corpus_pipeline": "row key"}


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, and that column's name.

    The numbers are stored, because a second run of a plan may number anew. Later stages find them
    by their mark. The name is one that the documents don't use.
    """
    for field in docs.schema:
        if field.metadata == _MARK:
            return docs, field.name
    key, taken = "_row_key", {c.lower() for c in docs.columns}
    while key in taken:
        key = f"_{key}"
    numbered = docs.select("*", F.monotonically_increasing_id().alias(key, metadata=_MARK))
    return stored(numbered, "keyed-rows"), key


def _by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keyed ``docs`` whose doc_id is the row's key, for operators that return it."""
    return docs.withColumn("doc_id", F.col(key))


def _without(docs: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Keyed ``docs`` but for the rows whose keys ``rejected`` holds as doc_id."""
    keys = stored(rejected.select(F.col("doc_id").alias(key)), "rejected")
    return docs.join(keys, key, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, given their host's record."""
    docs, key = _keyed(docs)
    return _without(docs, key, judge(_by_key(docs, key)).filter(~F.col("kept")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least doc_id.

    Of rows that share that doc_id one stays. Rows without a doc_id come last in their group.
    Different texts under one doc_id are different documents.
    """
    docs, key = _keyed(docs)
    found = near_duplicates(_by_key(docs, key), shingle=5, percent=80)
    copies = stored(found.filter("doc_id <> component_id").select("doc_id", "component_id"), "near-copies")
    firsts = copies.select(F.col("component_id").alias("doc_id")).distinct()
    members = copies.unionByName(firsts.withColumn("component_id", F.col("doc_id")))
    ids = docs.select(F.col(key).alias("doc_id"), F.col("doc_id").alias("id"))
    named = stored(members.join(ids, "doc_id"), "near-members")
    kept = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("kept"))
    return _without(docs, key, named.join(kept, "component_id").filter("doc_id <> kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold any passage of a benchmark item."""
    docs, key = _keyed(docs)
    found = find_passages(_by_key(docs, key), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, key, found.filter(F.size("hits") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that every source has its target share of words.

    Texts stay whole.
    """
    docs, key = _keyed(docs)
    _, draws = mix(docs, row=F.col(key), whole=True)
    copies = draws.select(F.col("row").alias(key))
    # The copies grow with the corpus, so they are never broadcast.
    return docs.join(stored(copies, "mixed-copies").hint("merge"), key).select(docs.columns).drop(key)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document, with all its columns, in one of eight shards of near equal bytes."""
    return assign_shards(docs, shards=8, with_documents=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each training shard holds of each source, to see before training whether shards are alike.

    Returns shard, source, documents, n_bytes, shard_share (of the shard's bytes) and corpus_share (of
    all bytes). Shards are alike where the two shares agree.
    """
    return manifest(stored(run(spark, tables_dir), "shards"))


def manifest(sharded: DataFrame) -> DataFrame:
    """``shard_manifest`` of documents that ``shard`` has placed."""
    held = sharded.groupBy("shard", F.col("document.source").alias("source")).agg(
        F.count("*").alias("documents"), F.sum(F.col("size") - 1).alias("n_bytes"))
    held = stored(held, "shard-sources")
    shards = held.groupBy("shard").agg(F.sum("n_bytes").alias("_in_shard"))
    sources = held.groupBy(F.col("source").alias("_source")).agg(F.sum("n_bytes").alias("_of_source"))
    total = held.agg(F.sum("n_bytes")).first()[0]
    return held.join(shards, "shard").join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "shard", "source", "documents", "n_bytes",
        F.try_divide(F.col("n_bytes").cast("double"), "_in_shard").alias("shard_share"),
        F.try_divide(F.col("_of_source").cast("double"), F.lit(total)).alias("corpus_share"))
