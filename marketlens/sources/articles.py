"""Landed news-search responses: JSON bodies flattened to one row per article.

Bodies are parsed with a declared schema (no inference).  A body that is NULL, not
JSON, or JSON without an ``articles`` array yields no articles and is quarantined with
its reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas

_ARTICLE = schemas.ARTICLE_BODY["articles"].dataType.elementType
# Elements stay JSON text at first, so that one odd element doesn't cost the others.
_BODY = T.ArrayType(T.StructType([
    T.StructField("status", T.StringType()), T.StructField("articles", T.ArrayType(T.StringType()))]))


def _parsed(responses: DataFrame) -> DataFrame:
    """Add ``_doc``, the body's fields, and ``_is_json``: the body is one JSON value and no more.

    The parser stops after a first value. In an array that ends with the body's own hash it has to
    read to the end, and a body can't close that array early without losing the hash.
    """
    mark = F.xxhash64("body").cast("string")
    listed = F.concat(F.lit("["), "body", F.lit(","), mark, F.lit("]"))
    strict = {"allowSingleQuotes": "false"}
    values = F.from_json(listed, "array<string>", strict)
    return responses.withColumn(
        "_is_json", F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == mark), F.lit(False))
    ).withColumn("_doc", F.when(F.col("_is_json"), F.get(F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), _BODY, strict), F.lit(0))))


def parse_article_responses(responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``articles`` array, in array position.

    An element that isn't an object gives a row without any field.
    """
    p = _parsed(responses).filter(F.col("_doc.articles").isNotNull())
    exploded = p.select("response_id", "fetched_at", "lang",
                        F.posexplode("_doc.articles").alias("position", "_text")) \
        .withColumn("a", F.from_json("_text", _ARTICLE))
    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at", "lang",
        F.col("a.publishedAt").alias("published_raw"),
        F.col("a.source.name").alias("source_name"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
    )


def article_parse_rejects(responses: DataFrame) -> DataFrame:
    """Responses without a readable ``articles`` array, with reason and status."""
    p = _parsed(responses)
    is_object = F.col("_is_json") & F.json_object_keys("body").isNotNull()
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_doc.articles").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_is_json"), F.lit("no_articles"))
        .otherwise(F.lit("bad_json"))
    )
    status = F.when(is_object, F.get_json_object("body", "$.status"))
    return p.select("response_id", "fetched_at", reason.alias("reason"), status.alias("status")) \
        .filter(F.col("reason").isNotNull())
