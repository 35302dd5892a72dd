"""Corpus jobs over the stored ``documents`` table, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontaminate, host_quality, language_id, mixing, near_duplicates, personal_data,
    repeated_passages, secret_scan, sharding, shared_passages, token_alignment, token_counts,
)
from marketlens.sources.tables import read_table


def _digest(parts: Column) -> Column:
    """SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)


def _span_texts(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality figures of every document and whether its host and rules keep it."""
    judged = host_quality.judge(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in counts), "base_failed", "kept",
        "n_failed", "host_rate")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources to target weights takes."""
    return mixing.taken_words(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they are."""
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return secret_scan.scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(_count_kind("secrets", k) for k in kinds),
        _digest(_span_texts(base)).alias("base_sha256"),
        F.array_join(_span_texts(F.col("secrets")), ",").alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    found = decontaminate.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in a byte-level encoding, and whether they pass 512."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it is."""
    names = F.array(*(F.lit(k) for k in personal_data.KINDS))
    named = F.transform("spans", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"], s["end"], s["base"]))
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", named.alias("spans")).withColumn(
        "base", F.filter("spans", lambda s: s["base"])).select(
        "doc_id", *(_count_kind("base", k) for k in personal_data.KINDS),
        _digest(_span_texts(F.col("base"))).alias("base_sha256"),
        F.array_join(_span_texts(F.col("spans")), ",").alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents nearly repeat each other, and the one of each group that stays."""
    groups = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that occur earlier."""
    return repeated_passages.remove_repeated(read_table(spark, tables_dir, "documents"), length=100)


def shared_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 35 words that occur anywhere else."""
    return shared_passages.remove_shared(read_table(spark, tables_dir, "documents"), length=35)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level encoding and a piece encoding of every document line up."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align(read_table(spark, tables_dir, "documents"), *files)
