"""Shards of near equal bytes that never split the copies of a text.

Texts are ordered by their checksum and fall into a fixed number of atoms, ranges of that
order. Consecutive atoms form a shard. The smallest capacity that lets all atoms fit the
shards is found by binary search, each candidate checked by filling shards greedily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ROWS_PER_CELL, stored, with_preceding_total

#: Atoms are told apart by the leading bits of the 32-bit checksum: 16,384 of them at most,
#: whatever the corpus holds.
ATOM_BITS = 14


def _filled(atoms: Column, capacity: Column) -> Column:
    """Fill shards in order, none beyond ``capacity``; the first atom of each later shard."""
    return F.aggregate(
        atoms,
        F.struct(F.lit(0).cast("long").alias("load"), F.array().cast("array<long>").alias("cuts")),
        lambda a, x: F.when(
            a["load"] + x["size"] > capacity,
            F.struct(x["size"].alias("load"), F.concat(a["cuts"], F.array(x["atom"])).alias("cuts")),
        ).otherwise(F.struct((a["load"] + x["size"]).alias("load"), a["cuts"].alias("cuts"))),
        lambda a: a["cuts"],
    )


def minimax_cuts(atoms: DataFrame, shards: int) -> list[int]:
    """Where to cut the ordered ``atoms`` (atom, size) so that the largest shard is smallest.

    Returns the first atom of every shard after the first, at most ``shards`` - 1 of them.
    The search runs as one SQL expression over the array of atoms; its length is bounded
    by the number of atoms, not by the number of documents.
    """
    row = stored(atoms, "shard-atoms").agg(
        F.sort_array(F.collect_list(F.struct("atom", "size"))).alias("atoms"),
        F.greatest(F.max("size"), F.ceil(F.sum("size") / shards)).alias("low"),
        F.sum("size").alias("high"))

    def middle(a: Column) -> Column:
        return F.floor((a["low"] + a["high"]) / 2)

    halved = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.col("high") - F.col("low") + 1))),
        F.struct("low", "high"),
        lambda a, _: F.when(
            F.size(_filled(F.col("atoms"), middle(a))) < shards,
            F.struct(a["low"].alias("low"), middle(a).alias("high")),
        ).otherwise(F.struct(
            F.least(middle(a) + 1, a["high"]).alias("low"), a["high"].alias("high"))),
        lambda a: a["high"],
    )
    # The capacity returns as a number: within one plan it would be searched again per atom.
    capacity = row.select(halved).first()[0]
    return list(row.select(_filled(F.col("atoms"), F.lit(capacity))).first()[0] or [])


def assign_shards(docs: DataFrame, shards: int = 8, with_documents: bool = False) -> DataFrame:
    """Give every row of ``docs`` its shard (from 0) and its slot there (gapless from 0).

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot. A null text
    counts as empty and goes where empty texts go. Equal texts share a shard, so a text with
    very many copies can make its shard larger than the others. Repeated rows get a slot
    each. No rows give no rows. ``with_documents`` adds each row of ``docs`` as the struct ``document``.
    """
    text = F.coalesce("text", F.lit(""))
    carried = [F.struct("*").alias("document")] if with_documents else []
    rows = stored(docs.select(
        "doc_id", *carried, (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-sizes")
    atom = F.shiftright("text_crc32", 32 - ATOM_BITS)
    atoms = rows.groupBy(atom.alias("atom")).agg(F.sum("size").alias("size"))
    cuts = minimax_cuts(atoms, shards)
    shard = sum(((atom >= cut).cast("int") for cut in cuts), F.lit(0))
    placed = with_preceding_total(
        rows.withColumn("shard", shard), "shard", ["doc_id", "text_crc32"], F.lit(1),
        F.lit(rows.count() // (shards * ROWS_PER_CELL) + 1))
    return placed.withColumnRenamed("before", "slot")
