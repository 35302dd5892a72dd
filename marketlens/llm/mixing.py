"""Mix the sources of a corpus to target weights and deal the mix to output shards.

Each source's documents form one stream of words in a fixed pseudo-random order, repeated
as often as its target asks. The stream is cut into blocks. A splitting tree divides the
sources' block quotas among the output shards: at every node a random half of all blocks
goes left, so each source's count there follows the multivariate hypergeometric law. The
shards then draw disjoint blocks in permuted order and shuffle their documents locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import ROWS_PER_CELL, stored, with_preceding_total, words
from marketlens.operators.sizing import broadcast_if_small

#: The mix takes a document at most this often.
MAX_REPEATS = 3
#: Blocks in the whole mix; sources can add one partly filled block each.
BLOCKS = 4_096
BROADCAST_SOURCES = 50_000


def source_targets(rows: DataFrame) -> DataFrame:
    """One row per source: its size, and its target share of all words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. A target stops
    at ``MAX_REPEATS`` times the source's size, and what is left over goes to the others by
    weight. With sources sorted by size per weight the full ones come first, which gives
    the level of the rest without repeated rounds.

    ``rows`` has source and size. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = sources.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", 1 + F.pmod(F.col("source_no") - 1, F.lit(3)))
    cap = MAX_REPEATS * F.col("source_size")
    filling = Window.orderBy(cap / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / F.sum("weight").over(onward)
    # The level of the first source that isn't full holds for all after it.
    return (
        ranked.withColumn("own_level", level)
        .withColumn("level", F.min(F.when(F.col("own_level") * F.col("weight") <= cap,
                                          F.struct(cap / F.col("weight"), "source_no", "own_level")))
                    .over(everything)["own_level"])
        .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "n_docs", "target")
    )


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give every block of every source an output shard.

    ``quotas`` has source_no and n_blocks. Returns source_no, block (from 0) and shard.
    ``shards`` must be a power of two. The number of rows is the number of blocks, which
    doesn't grow with the corpus.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    units = quotas.filter("n_blocks > 0").select(
        "source_no", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))
    split = units.withColumn("shard", F.lit(0))
    for depth in range(shards.bit_length() - 1):
        drawn = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(seed), F.lit(depth), "source_no", "block"), "source_no", "block")
        in_node = Window.partitionBy("shard")
        right = F.row_number().over(drawn) * 2 > F.count("*").over(in_node) + 1
        split = split.select("source_no", "block", (2 * F.col("shard") + right.cast("int")).alias("shard"))
    own_quota = split.groupBy("source_no", "shard").count()
    reach = Window.partitionBy("source_no").orderBy("shard")
    bounds = own_quota.select(
        "source_no", "shard", F.sum("count").over(reach).alias("end"), "count")
    permuted = Window.partitionBy("source_no").orderBy(
        F.xxhash64(F.lit(seed), F.lit("block"), "source_no", "block"), "block")
    turns = units.withColumn("turn", F.row_number().over(permuted))
    return turns.join(bounds, "source_no").filter(
        (F.col("turn") <= F.col("end")) & (F.col("turn") > F.col("end") - F.col("count"))
    ).select("source_no", "block", "shard")


def _long_ones_last(rows: DataFrame, quota: Column) -> tuple[DataFrame, Column]:
    """Part each source's rows longer than its quota from the others, and put them behind these.

    Returns the rows with their ``part`` and how many words of the source come before it.
    """
    part = 2 * F.col("source_no") + (F.col("size") > quota).cast("int")
    shorter = rows.groupBy(F.col("source_no").alias("_of")).agg(
        F.coalesce(F.sum(F.when(F.col("size") <= quota, F.col("size"))), F.lit(0)).alias("_shorter"))
    parted = rows.withColumn("part", part).join(
        broadcast_if_small(shorter, BROADCAST_SOURCES), F.col("source_no") == F.col("_of"))
    return parted, F.when(F.col("size") > quota, F.col("_shorter")).otherwise(F.lit(0))


def mix(docs: DataFrame, shards: int = 8, seed: int = 0, row: Column | None = None,
        whole: bool = False) -> tuple[DataFrame, DataFrame]:
    """Mix all of ``docs`` by ``source_targets``; returns (rows, draws).

    rows: one for each row of ``docs``, with row, doc_id, size in words, source_size, target.
    draws: one for each copy that the mix takes, with row, copy (from 0), words, shard and
    place; a shard is read in the order of place. The copy at the end of a source's quota
    gives only its first words, so that the quota is met exactly; all others are whole.
    A null text has no words and is never drawn. The same rows and seed give the same mix.
    ``row`` is a unique number of each row, by which draws can be joined back to ``docs``.

    With ``whole`` no copy is cut: one that reaches over its source's quota is taken as a whole if
    more than half of it fits, or if the source would have nothing else. Documents longer than the quota are
    taken last, so that they don't keep shorter ones out.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        (F.monotonically_increasing_id() if row is None else row).alias("row")), "mix-sizes")
    sources = stored(source_targets(sized), "mix-sources")
    few = broadcast_if_small(sources.withColumnRenamed("source", "name"), BROADCAST_SOURCES)
    rows = sized.join(few, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(1, -(-total // BLOCKS))
    quota = F.round("target").cast("long")
    quotas = sources.select("source_no", F.ceil(quota / block_words).cast("int").alias("n_blocks"))
    dealt = broadcast_if_small(stored(deal_blocks(quotas, shards, seed), "mix-blocks"),
                               BLOCKS + BROADCAST_SOURCES)

    worded, group, shift = rows.filter("size > 0"), "source_no", F.lit(0)
    if whole:
        (worded, shift), group = _long_ones_last(worded, quota), "part"
    streamed = with_preceding_total(
        worded, group, ["doc_id", "size"], F.col("size"), F.col("n_docs") / ROWS_PER_CELL + 1
    ).withColumn("before", F.col("before") + shift)
    copies = streamed.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))
    ).withColumn("start", F.col("copy") * F.col("source_size") + F.col("before"))
    taken = copies.withColumn("words", F.least(F.col("size"), quota - F.col("start"))).filter("words > 0")
    if whole:
        taken = taken.filter((2 * F.col("words") > F.col("size")) | (F.col("start") == 0)).withColumn(
            "words", F.col("size"))
    draws = (
        taken
        .withColumn("block", F.floor(F.col("start") / block_words).cast("int"))
        .join(dealt, ["source_no", "block"])
        .select("row", "doc_id", "copy", "size", "words", "shard",
                F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", "copy").alias("place"))
    )
    return rows.select("row", "doc_id", "size", "source_size", "target"), draws


def taken_words(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """How many words of each row of ``docs`` every shard of the mix takes, repeats counted.

    Returns doc_id, size, source_size, target, taken (by all shards) and shard_words, an array
    with the words that each shard takes.
    """
    rows, draws = mix(docs, shards, seed)
    none = F.lit(0).cast("long")
    by_shard = draws.groupBy("row").agg(F.array(*(
        F.sum(F.when(F.col("shard") == k, F.col("words")).otherwise(none)) for k in range(shards))).alias("drawn"))
    drawn = F.coalesce("drawn", F.array_repeat(none, shards))
    return rows.join(by_shard, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(drawn, none, lambda a, b: a + b).alias("taken"), drawn.alias("shard_words"))
