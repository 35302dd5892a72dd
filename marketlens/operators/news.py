"""News selection: topic filter, newest per response, removed titles, first-arrival dedup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import config
from marketlens.functions.parsing import parse_published_lenient

# Topic clusters, in output order.  Matching is case-insensitive on whole words.
TOPIC_CLUSTERS = (
    ("geopolitics", ("war", "conflict", "military", "sanction", "geopolitical crisis", "oil prices",
                     "crude")),
    ("macro", ("fed rate", "interest rate", "inflation", "recession", "FOMC", "central bank",
               "liquidity crunch", "brent")),
    ("regulation", ("SEC", "CFTC", "regulation", "subprime", "ETF", "wall street", "banking")),
)
# At least one of these must also appear.
CRYPTO_TERMS = ("crypto", "bitcoin", "ethereum", "btc", "eth")

_REMOVED_MARK = "[Removed]"


def whole_word_pattern(terms) -> str:
    """Case-insensitive regex matching any term with no letter or digit on either side."""
    alternatives = "|".join(t.replace(" ", "\\x20") for t in terms)
    return f"(?i)(?<![\\p{{L}}\\p{{N}}])(?:{alternatives})(?![\\p{{L}}\\p{{N}}])"


def _mentions(terms) -> Column:
    p = whole_word_pattern(terms)
    return F.coalesce(F.col("title"), F.lit("")).rlike(p) | F.coalesce(F.col("description"), F.lit("")).rlike(p)


def topic_articles(articles: DataFrame, lang: str = "en") -> DataFrame:
    """English articles about a topic cluster that also mention crypto, with the clusters."""
    flags = [(name, _mentions(terms)) for name, terms in TOPIC_CLUSTERS]
    cluster = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    any_topic = flags[0][1] | flags[1][1] | flags[2][1]
    return articles.filter((F.col("lang") == F.lit(lang)) & any_topic & _mentions(CRYPTO_TERMS)) \
        .withColumn("cluster", cluster)


def drop_removed(articles: DataFrame) -> DataFrame:
    """Drop NULL or empty titles and titles containing the provider's removed mark."""
    t = F.col("title")
    return articles.filter(t.isNotNull() & (t != F.lit("")) & ~t.contains(_REMOVED_MARK))


def rank_newest(articles: DataFrame, n: int = config.ARTICLES_PER_RESPONSE) -> DataFrame:
    """Rank each response's articles newest first and keep ranks 1..n.

    Unreadable times rank last; ties go to the smaller position.  Spark plans the rank
    filter as a per-group limit, so each response keeps at most ``n`` rows early.
    """
    w = Window.partitionBy("response_id").orderBy(
        parse_published_lenient("published_raw").desc_nulls_last(), F.col("position").asc())
    return articles.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def arrival_order() -> Column:
    return F.struct("fetched_at", "response_id", "position")


def first_arrival_per_title(articles: DataFrame) -> DataFrame:
    """Each exact title once, from its first arrival (fetched_at, response_id, position)."""
    cols = [c for c in articles.columns if c != "title"]
    picked = articles.groupBy("title").agg(F.min_by(F.struct(*cols), arrival_order()).alias("_a"))
    return picked.select("title", *[F.col(f"_a.{c}").alias(c) for c in cols])


def new_articles(candidates: DataFrame, stored_titles: DataFrame) -> DataFrame:
    """First arrival of each title not already stored (titles compare exactly)."""
    first = first_arrival_per_title(candidates)
    return first.join(stored_titles.select("title").distinct(), "title", "left_anti")


def selected_new_articles(parsed: DataFrame, news_log: DataFrame) -> DataFrame:
    """Topic articles, ten newest per response, titles present, not yet stored."""
    ranked = rank_newest(topic_articles(parsed)).drop("rank", "cluster")
    return new_articles(drop_removed(ranked), news_log)
