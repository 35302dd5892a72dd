"""Find personal data by weak supervision, in Spark expressions alone.

Expressions collect candidate spans. Labelers that each know one thing (the format, a check
sum, known number ranges and domains, words nearby, the neighbouring characters) vote on
every candidate or abstain. Expectation-maximisation estimates how reliable each labeler is
and how likely each candidate is personal data. A naive Bayes classifier over the spans' own
features learns from these estimates and decides. Spans that pass their kind's own rule are
always reported; the classifier adds further ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the look behind keep the search linear in very long runs; they match
#: what plain greedy expressions match.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Looser forms, reported only if the classifier agrees.
SPELLED_EMAIL = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++"
                 r"(?:\x20?[\[(]dot[\])]\x20?[a-z0-9-]++)++")
LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

CUES = r"(?i)\b(mail|e-mail|contact|phone|tel|call|fax|mobile|card|visa|credit|address|host|login)\b"
COUNTER_CUES = r"(?i)\b(order|invoice|isbn|version|build|serial|part|page|total)\b"
#: Leading digits of the large card issuers' numbers.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|36|38|6011|65|35)"
DOMAINS = r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|it|uk|nl|eu)$"
COUNTRY_CODES = r"^\+(1|7|20|27|3[0-4]|36|39|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"

LABELERS = ("format", "checksum", "gazetteer", "context", "edges")
EM_ROUNDS = 12
#: Characters before a span in which words count as context.
CONTEXT = 24
#: Spans of this many times four characters and more count as equally long, so that lengths
#: have few values.
LONGEST = 16
#: Matches whose offsets are summed up together; bounds the copying of growing arrays.
MATCH_GROUP = 256
_SPAN = "array<struct<start:int,end:int,value:string,near:string,next:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first.

    Each has its start and end in code points, its value, the text near its start and the
    character after it. Every part of the text is read a fixed number of times, so that texts
    with very many matches stay cheap.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(
        values.alias("value"),
        F.transform(gaps, lambda g: F.struct(
            F.length(g).alias("length"), F.right(g, F.lit(CONTEXT)).alias("near"))).alias("gap"),
        F.slice(F.transform(gaps, lambda g: F.substring(g, 1, 1)), F.lit(2), F.size(values)).alias("next"))

    def add(a: Column, m: Column) -> Column:
        start = a["at"] + m["gap"]["length"]
        end = start + F.length(m["value"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"),
                        m["gap"]["near"].alias("near"), m["next"].alias("next"))
        return F.when(m["value"].isNull(), a).otherwise(
            F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans")))

    def add_group(a: Column, group: Column) -> Column:
        empty = F.struct(a["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(group, empty, add, lambda b: F.struct(
            b["at"].alias("at"), F.concat(a["groups"], F.array(b["spans"])).alias("groups")))

    # One step per group; the array of matches is built once, outside the steps.
    grouped = F.transform(
        F.array(zipped), lambda z: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(z) / MATCH_GROUP).cast("int")),
            lambda g: F.slice(z, g * MATCH_GROUP + 1, F.lit(MATCH_GROUP))))[0]
    return F.aggregate(
        grouped,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("groups")),
        add_group, lambda a: F.flatten(a["groups"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _has_small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\.", -1),
                    lambda p: F.coalesce(p.try_cast("bigint"), F.lit(256)) <= 255)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id and candidates, an array with every possible span and the votes on it."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(_SPAN)

    def found(pattern: str, needs: str) -> Column:
        return F.when(F.col("t").rlike(needs), matches(F.col("t"), pattern)).otherwise(none)

    spans = docs.select("doc_id", text.alias("t")).select(
        "doc_id", found(EMAIL, "@").alias("email"), found(IP, r"[0-9]\.[0-9]").alias("ip"),
        found(CARD, "[0-9]{2}|[0-9][ -][0-9]").alias("card"), found(PHONE, r"\+[0-9]").alias("phone"),
        found(SPELLED_EMAIL, r"(?i)[\[(]at[\])]").alias("spelled"),
        found(LOCAL_PHONE, r"[0-9]{3}[ .-][0-9]{4}").alias("local"))

    def as_kind(spans: str, kind: int, passes) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"], F.lit(kind).alias("kind"), s["end"], s["value"], s["near"], s["next"],
            passes(s["value"]).alias("base")))

    def is_card(value: Column) -> Column:
        return F.length(_digits(value)).between(14, 19) & _passes_luhn(_digits(value))

    kinds = spans.select("doc_id", F.concat(
        as_kind("email", 0, lambda v: F.lit(True)),
        as_kind("ip", 1, _has_small_parts),
        F.filter(as_kind("card", 2, is_card), lambda s: F.length(_digits(s["value"])).between(13, 19)),
        as_kind("phone", 3, lambda v: F.length(_digits(v)).between(10, 15)),
        as_kind("spelled", 0, lambda v: F.lit(False)),
        as_kind("local", 3, lambda v: F.lit(False))).alias("c"))

    def voted(s: Column) -> Column:
        joined = s["near"].rlike(r"[\p{L}0-9]$") | s["next"].rlike(r"[\p{L}0-9]")
        value, kind = s["value"], s["kind"]
        known = (F.when(kind == 0, F.when(value.rlike(DOMAINS), 1).otherwise(0))
                 .when(kind == 1, _vote(~value.rlike(r"^(0|127|2[2-5][0-9])\."), F.lit(True)))
                 .when(kind == 2, _vote(_digits(value).rlike(ISSUERS), F.lit(True)))
                 .otherwise(F.when(value.rlike(COUNTRY_CODES), 1).otherwise(0)))
        return F.struct(
            s["start"], kind, s["end"], s["base"],
            F.when(s["base"], 1).otherwise(0).alias("format"),
            F.when(kind == 2, _vote(s["base"], F.lit(True))).otherwise(0).alias("checksum"),
            known.alias("gazetteer"),
            _vote(s["near"].rlike(CUES), s["near"].rlike(COUNTER_CUES)).alias("context"),
            _vote(~joined, F.lit(True)).alias("edges"),
            F.array(
                F.concat(F.lit("length "), kind, F.lit(" "),
                         F.least(F.floor((s["end"] - s["start"]) / 4), F.lit(LONGEST))),
                F.concat(F.lit("separators "), kind, F.lit(" "),
                         F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(6))),
                F.concat(F.lit("start "), kind, F.lit(" "), F.regexp_replace(F.substring(value, 1, 1), "[A-Za-z]", "a")),
            ).alias("features"))

    return kinds.select("doc_id", F.transform("c", voted).alias("candidates"))


def estimate(votes: DataFrame) -> Column | None:
    """How likely a candidate with given votes is personal data, as an expression.

    ``votes`` has a column per labeler and n, the number of candidates with these votes.
    Labelers are taken as independent given the truth. The first guess is the majority.
    Each round reads only the counted vote patterns, of which there are at most 3 to the
    power of the number of labelers. Returns None without candidates.
    """
    odds = sum((F.col(name) for name in LABELERS), F.lit(0)).cast("double")
    for _ in range(EM_ROUNDS):
        likely = 1 / (1 + F.exp(-odds))
        sums = votes.withColumn("q", likely).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("q")).alias("yes"),
            *(F.sum(F.when(F.col(name) == v, F.col("n") * F.col("q")).otherwise(0.0)).alias(f"{name} {v}")
              for name in LABELERS for v in (-1, 0, 1)),
            *(F.sum(F.when(F.col(name) == v, F.col("n")).otherwise(0)).alias(f"all {name} {v}")
              for name in LABELERS for v in (-1, 0, 1))).first()
        if not sums["n"]:
            return None
        yes, no = sums["yes"] + 1, sums["n"] - sums["yes"] + 1
        odds = F.lit(math.log(yes / no))
        for name in LABELERS:
            weight = F.lit(0.0)
            for v in (-1, 0, 1):
                for_yes = (sums[f"{name} {v}"] + 1) / (yes + 2)
                for_no = (sums[f"all {name} {v}"] - sums[f"{name} {v}"] + 1) / (no + 2)
                weight = F.when(F.col(name) == v, math.log(for_yes / for_no)).otherwise(weight)
            odds = odds + weight
    return 1 / (1 + F.exp(-odds))


def fit_classifier(candidates: DataFrame) -> tuple[float, dict[str, float]]:
    """Prior log odds, and the log odds that each feature value adds.

    Features take few values each, so both the counted patterns and the result are small.
    """
    patterns = stored(
        candidates.groupBy(*LABELERS, "features").agg(F.count("*").alias("n")), "span-patterns")
    likely = estimate(patterns)
    if likely is None:
        return 0.0, {}
    weighed = patterns.select("features", F.col("n"), (F.col("n") * likely).alias("yes"))
    total = weighed.agg(F.sum("yes").alias("yes"), F.sum("n").alias("n")).first()
    yes, no = total["yes"] + 1, total["n"] - total["yes"] + 1
    values = weighed.select(F.explode("features").alias("feature"), "n", "yes").groupBy("feature").agg(
        F.sum("yes").alias("yes"), F.sum("n").alias("n")).collect()
    return math.log(yes / no), {
        r.feature: math.log((r.yes + 1) / yes) - math.log((r.n - r.yes + 1) / no) for r in values}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data in every whole text of ``docs``.

    Returns one row per row of ``docs``: doc_id and spans, an array of (start, kind, end,
    base) in order; ``kind`` is a number in ``KINDS`` and ``end`` is exclusive, both offsets
    in code points. ``base`` spans pass their kind's own rule; others are the classifier's, and
    never overlap a base span. Null and empty texts have none.
    """
    rows = stored(find_candidates(docs), "span-candidates")
    each = rows.select(F.explode("candidates").alias("c")).select(
        *(F.col(f"c.{name}") for name in LABELERS), F.col("c.features"))
    prior, weights = fit_classifier(each)
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None

    def accepted(s: Column) -> Column:
        if table is None:
            return s["base"]
        score = F.aggregate(s["features"], F.lit(prior), lambda a, f: a + F.coalesce(table[f], F.lit(0.0)))
        free = ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return s["base"] | ((score > 0) & free)

    return (
        rows.withColumn("base", F.filter("candidates", lambda s: s["base"]))
        .select("doc_id", F.sort_array(F.transform(
            F.filter("candidates", accepted),
            lambda s: F.struct(s["start"], s["kind"], s["end"], s["base"]))).alias("spans"))
    )
