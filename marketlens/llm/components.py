"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def _to_least(edges: DataFrame, keep) -> DataFrame:
    """Tie the neighbours ``b`` of every ``a`` that pass ``keep`` to a's least neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    return edges.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``links`` has integer columns a and b. Returns node and component, its least member.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the least node it knows. The number of links never grows, and the
    rounds grow with the logarithm of the graph. Nodes without links aren't returned.
    """
    pairs = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, F.col("b") > F.col("a")).filter("a <> b").distinct()
        larger = stored(larger, "links")
        smaller = _to_least(larger, F.col("b") != F.col("least")).union(
            larger.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        pairs = stored(smaller, "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
