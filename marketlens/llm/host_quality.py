"""Quality rules judged per document and per host.

Every document is measured once. A host's share of failing documents is shrunk towards
the share of all hosts with a beta prior fitted to the hosts themselves, so that a host
with few documents isn't judged by chance. A host that clearly fails more often than the
corpus gets a strict verdict, which decides how many rule failures its documents may have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored, words
from marketlens.operators.sizing import broadcast_if_small

#: Words in a window that counts as repeated when the document holds it twice.
WINDOW = 5
SYMBOLS = r"[^#*$%&|<>]+"
#: Hosts whose verdicts are broadcast; more of them join by a shuffle.
BROADCAST_HOSTS = 50_000


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted ``starts``."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda a, s: F.struct(
            s.alias("last"), (a["total"] + F.least(F.lit(WINDOW), s - a["last"])).alias("total")),
        lambda a: a["total"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """The figures that the rules need, for every row of ``docs`` and its whole text.

    Returns doc_id, source, n_words, word_chars, n_symbols, n_marks (the symbols but for the
    bars that part the cells of tables), n_lines, n_dup_lines and n_repeat_words. A null text
    counts as empty. Repeated rows are measured each.
    """
    text = F.coalesce("text", F.lit(""))
    n_windows = F.greatest(F.size("w") - (WINDOW - 1), F.lit(0))
    shifted = [F.slice("w", i + 1, n_windows).alias(f"w{i}") for i in range(WINDOW)]
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "source", "text", words(F.col("text")).alias("w"))
        .select(
            "doc_id", "source",
            F.size("w").alias("n_words"),
            F.length(F.array_join("w", "")).alias("word_chars"),
            F.regexp_replace(text, SYMBOLS, "").alias("symbols"),
            lines.alias("lines"),
            F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(x)).alias("keys"))
        .select(
            "doc_id", "source", "n_words", "word_chars",
            F.length("symbols").alias("n_symbols"),
            F.length(F.translate("symbols", "|", "")).alias("n_marks"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            # Most texts repeat no window: only the others are sorted.
            F.when(F.size(F.array_distinct("keys")) < F.size("keys"),
                   F.sort_array(F.transform("keys", lambda k, i: F.struct(k.alias("k"), i.alias("i")))))
            .alias("s"))
        .withColumn(
            "twice",
            F.filter("s", lambda x, i: (x["k"] == F.get("s", i - 1)["k"])
                     | (x["k"] == F.get("s", i + 1)["k"])))
        .withColumn("n_repeat_words", F.coalesce(
            _covered(F.sort_array(F.transform("twice", lambda x: x["i"]))), F.lit(0)))
        .drop("s", "twice")
    )


def with_failures(measured: DataFrame) -> DataFrame:
    """Add base_failed and n_failed, the number of rules that a document fails."""
    n = F.col("n_words")
    base = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    rules = [
        base,
        F.col("n_symbols") * 5 > n,
        # Tables have many bars and fail one rule by them; other symbols in such number are junk.
        F.col("n_marks") * 2 > n,
        # One line repeated in a very short text is no sign of junk.
        (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
    ]
    return measured.withColumns(
        {"base_failed": base, "n_failed": sum((r.cast("int") for r in rules), F.lit(0))})


def host_verdicts(judged: DataFrame, strict_odds: float) -> DataFrame:
    """One row per host: source, host_rate (the shrunk share of failures) and strict.

    A host is strict if the odds that its documents fail are more than ``strict_odds`` times
    those of the whole corpus, even at two standard deviations below its shrunk share.

    The prior's mean and strength come from the mean and spread of the hosts' own shares,
    less the spread that chance alone would give. Hosts that don't differ beyond chance all
    get the common share.
    """
    hosts = judged.groupBy("source").agg(
        F.count("*").alias("n"), F.sum((F.col("n_failed") > 0).cast("int")).alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("chance")).first()
    mean = prior["mean"] or 0.0
    by_chance = mean * (1 - mean) * (prior["chance"] or 0.0)
    between = max((prior["spread"] or 0.0) - by_chance, 1e-9)
    strength = max(mean * (1 - mean) / between - 1, 0.0)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    surely = F.col("host_rate") - 2 * F.sqrt(
        F.greatest(F.col("host_rate") * (1 - F.col("host_rate")), F.lit(0.0)) / (F.col("n") + strength + 1))
    return hosts.withColumn("host_rate", rate).select(
        "source", "host_rate", (surely * (1 - mean) > strict_odds * mean * (1 - surely)).alias("strict"))


def judge(docs: DataFrame, strict_odds: float = 2.0) -> DataFrame:
    """Measure all of ``docs`` and decide for each row whether it is kept.

    A document goes when it is too short or repeats itself. Otherwise it may fail one
    further rule, and none where its host clearly fails more often than the corpus, by
    ``strict_odds``. Text full of symbols other than table bars fails two rules at once.
    A document that fails no rule stays, whatever its host. Rows without a source share
    one host. Adds host_rate and kept to the columns of ``measure`` and ``with_failures``.
    """
    judged = stored(with_failures(measure(docs)), "quality-measures")
    verdicts = stored(host_verdicts(judged, strict_odds), "host-verdicts")
    hosts = broadcast_if_small(verdicts.withColumnRenamed("source", "host"), BROADCAST_HOSTS)
    allowed = F.when(F.col("strict"), 0).otherwise(1)
    return (
        judged.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").drop("host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_failed") <= allowed))
    )
