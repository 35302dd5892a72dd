"""Lexicon sentiment of article texts as a Spark job.

The score follows the published VADER rules (Hutto and Gilbert, ICWSM 2014): token
valences from a lexicon, adjusted by boosters and dampeners, capitals, negators and
``but``; summed, emphasised by exclamation marks, then normalised to [-1, 1].

Plan: tokenise each text with array functions, pair every token with its three
predecessors in the same row, explode, join the lexicon (broadcast by Spark when its
measured size is under the broadcast threshold), and sum the
token scores back per article (a partial aggregation: all tokens of an article sit in
one partition before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.sizing import broadcast_if_small

# Domain valences that replace or extend the base lexicon.
OVERRIDES = (
    ("bullish", 2.0), ("pump", 1.5), ("surge", 1.5), ("etf", 1.5),
    ("dump", -1.5), ("attack", -1.5),
    ("bearish", -2.0), ("hack", -2.0), ("war", -2.0), ("ban", -2.0),
    ("scam", -2.5), ("collapse", -2.5),
)

# Lexicons up to this many rows are broadcast to the token rows.
LEXICON_BROADCAST_ROWS = 1_000_000

# VADER constants.
BOOST = 0.293          # booster / dampener step
CAPS_BOOST = 0.733     # all-capitals emphasis
NEGATION = -0.74       # negator multiplier
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION = 0.292    # per '!', at most four
MAX_EXCLAMATIONS = 4
NORMALISE_ALPHA = 15.0
POSITIVE_AT, NEGATIVE_AT = 0.05, -0.05

# VADER intensifiers (single words) that raise the magnitude of the next words.
BOOSTERS = (
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably", "decidedly",
    "deeply", "effing", "enormous", "enormously", "entirely", "especially", "exceptional",
    "exceptionally", "extreme", "extremely", "fabulously", "flipping", "flippin", "frackin",
    "fracking", "fricking", "frickin", "frigging", "friggin", "fully", "fuckin", "fucking", "fuggin",
    "fugging", "greatly", "hella", "highly", "hugely", "incredible", "incredibly", "intensely",
    "major", "majorly", "more", "most", "particularly", "purely", "quite", "really", "remarkably",
    "so", "substantially", "thoroughly", "total", "totally", "tremendous", "tremendously", "uber",
    "unbelievably", "unusually", "utter", "utterly", "very",
)
# VADER dampeners (single words) that lower the magnitude of the next words.
DAMPENERS = (
    "almost", "barely", "hardly", "kinda", "kindof", "kind-of", "less", "little", "marginal",
    "marginally", "occasional", "occasionally", "partly", "scarce", "scarcely", "slight",
    "slightly", "somewhat", "sorta", "sortof", "sort-of",
)
# VADER negators.
NEGATORS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt", "ain't", "aren't",
    "can't", "couldn't", "daren't", "didn't", "doesn't", "dont", "hadnt", "hasnt", "havent", "isnt",
    "mightnt", "mustnt", "neither", "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't",
    "mustn't", "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent", "oughtn't", "shan't", "shouldn't",
    "uh-uh", "wasn't", "weren't", "without", "wont", "wouldnt", "won't", "wouldn't", "rarely",
    "seldom", "despite",
)

_PUNCT_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
_EDGE_PUNCT = f"^{_PUNCT_CLASS}+|{_PUNCT_CLASS}+$"
# Tokens are whitespace runs; a one-character run is never a word, and stripping edge
# punctuation only applies when more than two characters remain, so the kept tokens
# are exactly the runs of two or more characters.
_TOKEN = r"\S{2,}"
# A kept token with no lower-case letter and at least one capital.
_CAPS_TOKEN = r"(?:^|\s)(?=\S{2})[^\sa-z]*[A-Z][^\sa-z]*(?=\s|$)"
# A kept token that is not all capitals.
_NON_CAPS_TOKEN = r"(?:^|\s)(?=\S{2})(?:\S*[a-z]\S*|[^\sA-Z]+)(?=\s|$)"
# Text before the first token that reads "but" once its edge punctuation is stripped.
_BUT_TOKEN = f"(?i)(?<!\\S){_PUNCT_CLASS}*but{_PUNCT_CLASS}*(?!\\S)"
_BEFORE_BUT = f"(?is)^(.*?){_BUT_TOKEN}"


def override_lexicon(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(OVERRIDES), "word string, valence double")


def merge_lexicon(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Base rows whose word is not overridden, plus the overrides; one row per word."""
    keep = base.join(overrides.select("word"), "word", "left_anti").withColumn("source", F.lit("base"))
    return keep.select("word", "valence", "source").unionByName(
        overrides.select("word", "valence").withColumn("source", F.lit("override")))


def _strip(w: Column) -> Column:
    """Edge punctuation removed when more than two characters remain."""
    bare = F.regexp_replace(w, _EDGE_PUNCT, "")
    return F.when(F.length(bare) > 2, bare).otherwise(w)


def _is_caps(w: Column) -> Column:
    return (w == F.upper(w)) & w.rlike("[A-Z]")


def sentiment_label(compound: Column | str) -> Column:
    """POSITIVE at >= 0.05, NEGATIVE at <= -0.05, else NEUTRAL."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return (F.when(c >= F.lit(POSITIVE_AT), F.lit("POSITIVE"))
            .when(c <= F.lit(NEGATIVE_AT), F.lit("NEGATIVE"))
            .otherwise(F.lit("NEUTRAL")))


def score_sentiment(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame,
                    carry: list[str] | None = None) -> DataFrame:
    """``keys`` with ``compound`` (rounded to 4 places) and ``sentiment`` for each text.

    ``keys`` must identify the rows of ``df``; ``carry`` names further columns of ``df``
    to return alongside.  ``lexicon`` is a table ``(word, valence)``; Spark picks the join
    by its measured size.  The input is read once: every text explodes to its tokens (one
    empty row for a text without tokens), tokens left-join the lexicon, and one grouped
    sum per text, partial before the shuffle, gives the score.
    """
    carry = [c for c in (carry or []) if c not in keys]
    boosters = F.array(*[F.lit(w) for w in BOOSTERS])
    dampeners = F.array(*[F.lit(w) for w in DAMPENERS])
    negators = F.array(*[F.lit(w) for w in NEGATORS])

    txt = F.coalesce(F.col(text), F.lit(""))
    toks = F.regexp_extract_all(txt, F.lit(_TOKEN), 0)
    base = df.select(*keys, *carry, txt.alias("_text"), toks.alias("toks"))
    n = F.size("toks")
    none = F.array(F.lit(None).cast("string"))

    def shifted(k: int) -> Column:
        pad = F.concat(*([none] * k)) if k > 1 else none
        return F.concat(pad, F.slice("toks", 1, F.greatest(n - k, F.lit(0))))

    but_at = F.when(F.col("_text").rlike(_BUT_TOKEN),
                    F.size(F.regexp_extract_all(F.regexp_extract("_text", _BEFORE_BUT, 1), F.lit(_TOKEN), 0)) + 1) \
        .otherwise(F.lit(0))
    base = base.select(
        *keys, *carry,
        (F.col("_text").rlike(_CAPS_TOKEN) & F.col("_text").rlike(_NON_CAPS_TOKEN)).alias("_cap_diff"),
        but_at.alias("_but"),
        F.least(F.size(F.split("_text", "!", -1)) - 1, F.lit(MAX_EXCLAMATIONS)).alias("_bangs"),
        "toks", shifted(1).alias("p1"), shifted(2).alias("p2"), shifted(3).alias("p3"),
    )
    tok = base.select(*keys, *carry, "_bangs", "_but", "_cap_diff",
                      F.posexplode_outer(F.arrays_zip("toks", "p1", "p2", "p3")).alias("_i", "it"))
    # Carried columns ride on each text's first token row only, so a long text is not
    # copied once per token.
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    tok = tok.select(*keys, *[F.when(first, F.col(c)).alias(c) for c in carry],
                     "_bangs", "_but", "_cap_diff", "_i", _strip(F.col("it.toks")).alias("_w"),
                     *[_strip(F.col(f"it.{k}")).alias(f"_{k}") for k in ("p1", "p2", "p3")])
    lex = broadcast_if_small(lexicon.select(F.col("word").alias("_lw"), F.col("valence").alias("_v")),
                             LEXICON_BROADCAST_ROWS)
    tok = tok.join(lex, F.lower(F.col("_w")) == F.col("_lw"), "left")

    v = F.col("_v")
    v = v + F.when(_is_caps(F.col("_w")) & F.col("_cap_diff"),
                   F.when(v > 0, F.lit(CAPS_BOOST)).otherwise(F.lit(-CAPS_BOOST))).otherwise(F.lit(0.0))

    def booster(prev: str, factor: float) -> Column:
        p = F.col(f"_{prev}")
        pl = F.lower(p)
        step = (F.when(F.array_contains(boosters, pl), F.lit(BOOST))
                .when(F.array_contains(dampeners, pl), F.lit(-BOOST))
                .otherwise(F.lit(0.0)))
        step = F.when(F.col("_v") < 0, -step).otherwise(step)
        caps = F.when((step != 0) & _is_caps(p) & F.col("_cap_diff"),
                      F.when(F.col("_v") > 0, F.lit(CAPS_BOOST)).otherwise(F.lit(-CAPS_BOOST))) \
            .otherwise(F.lit(0.0))
        return F.coalesce((step + caps) * F.lit(factor), F.lit(0.0))

    v = v + booster("p1", 1.0) + booster("p2", 0.95) + booster("p3", 0.9)
    for prev in ("p1", "p2", "p3"):
        v = v * F.when(F.array_contains(negators, F.lower(F.col(f"_{prev}"))), F.lit(NEGATION)) \
            .otherwise(F.lit(1.0))
    pos = F.col("_i") + 1
    v = v * (F.when(F.col("_but") == 0, F.lit(1.0))
             .when(pos < F.col("_but"), F.lit(BUT_BEFORE))
             .when(pos > F.col("_but"), F.lit(BUT_AFTER))
             .otherwise(F.lit(1.0)))
    j = tok.groupBy(*keys).agg(F.sum(v).alias("_s"), F.max("_bangs").alias("_bangs"),
                               *[F.first(c, ignorenulls=True).alias(c) for c in carry])
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    emph = F.col("_bangs").cast("double") * F.lit(EXCLAMATION)
    s = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(s)
    compound = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(NORMALISE_ALPHA)))), 4)
    return j.select(*keys, *carry, compound.alias("compound")).withColumn("sentiment", sentiment_label("compound"))
