"""Tell the language of texts in two steps: the family first, then the language in it.

Texts become normalised counts of hashed byte trigrams. One set of linear support vector
machines separates the language families. Within each family there is a machine for every
two languages, which tells just these apart, and the language that wins most of them is taken.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import pieces

#: Hash buckets of trigrams.
DIMENSIONS = 4_096
#: Labelled documents per language that the machines learn from.
SAMPLE_PER_LANGUAGE = 400
#: Families of common written languages; a language that isn't listed is its own family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
}
_LETTER = re.compile(r"[^\W\d_]")


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of unit length for each text: square roots of its trigram counts.

    Capital letters A to Z count as small ones. Every byte of a text is used.
    """
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(low) >= 3:
        key = (low[:-2] * 0x9E3779B1 + low[1:-1] * 0x85EBCA6B + low[2:] * 0xC2B2AE35).astype(np.uint32)
        key = (key ^ (key >> 15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a >= 3:
                out[i] = np.bincount(key[a:b - 2], minlength=DIMENSIONS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machines(x: np.ndarray, labels: np.ndarray, rounds: int = 200) -> tuple[list[str], np.ndarray]:
    """One linear support vector machine per label against all others.

    Minimises the squared hinge loss by accelerated gradient steps, both sides of a machine
    weighing the same. Returns the labels and a weight column for each; the last row is
    the offset.
    """
    names = sorted(set(labels.tolist()))
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    sign = np.where(labels[:, None] == np.array(names)[None, :], 1, -1).astype(np.float32)
    share = np.where(sign > 0, 0.5 / np.maximum((sign > 0).sum(0), 1), 0.5 / np.maximum((sign < 0).sum(0), 1)).astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], len(names)), np.float32)
    decay, step = 1e-4, 1 / (4 + 1e-4)
    for k in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead + step * (2 * x.T @ (share * sign * slack) - decay * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return names, weights


class Relatives:
    """The languages of one family, with a machine for every two of them."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        self.names = sorted(set(languages.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        columns = []
        for a, b in self.pairs:
            either = (languages == self.names[a]) | (languages == self.names[b])
            columns.append(fit_machines(x[either], languages[either])[1][:, 0])
        self.weights = np.stack(columns, axis=1) if columns else None

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language that wins most duels of each row, and its mean confidence in them.

        Among languages with equally many wins, the more confident one is taken.
        """
        if self.weights is None:
            return np.full(len(x), self.names[0], object), np.ones(len(x))
        margins = x @ self.weights[:-1] + self.weights[-1]
        likely = 1 / (1 + np.exp(-8 * np.clip(margins, -50, 50)))
        wins, trust = np.zeros((2, len(x), len(self.names)))
        for k, (a, b) in enumerate(self.pairs):
            wins[:, a] += margins[:, k] >= 0
            wins[:, b] += margins[:, k] < 0
            trust[:, a] += likely[:, k]
            trust[:, b] += 1 - likely[:, k]
        trust /= len(self.names) - 1
        best = (wins + trust / 2).argmax(axis=1)
        return np.array(self.names, object)[best], trust[np.arange(len(x)), best]


class LanguageModel:
    """Machines for the families, and for the languages of every family with several."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(v) for v in languages.tolist()])
        self.families, self.family_weights = fit_machines(x, families)
        self.members = {f: Relatives(x[families == f], languages[families == f]) for f in self.families}

    @staticmethod
    def _best(x: np.ndarray, names: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning label of each row and its share of confidence among the labels."""
        margins = x @ weights[:-1] + weights[-1]
        odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
        return np.array(names, object)[margins.argmax(axis=1)], 1 / odds.sum(axis=1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and the two steps' confidence multiplied."""
        found, score = self._best(x, self.families, self.family_weights)
        language = found.copy()
        for family, relatives in self.members.items():
            rows = np.flatnonzero(found == family)
            if len(rows):
                language[rows], within = relatives.predict(x[rows])
                score[rows] *= within
        return language, score


def _featured(batches):
    for batch in batches:
        for first, data, offsets in pieces(batch.column("text")):
            x = features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(first, len(x)), pa.array([r.tobytes() for r in x], pa.binary())],
                ["lang", "x"])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from at most ``per_language`` documents of each language in ``labelled``.

    The sample is a fixed pseudo-random one by doc_id. Only its feature rows, of fixed
    length, reach the driver. Rows without a language or text don't count. Returns None
    when nothing is left to learn from.
    """
    usable = labelled.filter("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count()
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # About twice the sample passes this filter, so that ranking never sorts a whole language.
    near = usable.select("doc_id", "lang", turn.alias("turn")).join(F.broadcast(sizes), "lang").filter(
        F.col("turn") * F.col("count") <= 2 * per_language)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "doc_id")))
    chosen = ranked.filter(F.col("rank") <= per_language).select("doc_id", "lang")
    rows = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").mapInArrow(
        _featured, "lang string, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.x)))
    return LanguageModel(
        np.stack([np.frombuffer(r.x, np.float32) for r in rows]), np.array([r.lang for r in rows], object))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text of ``docs``: doc_id, lang_pred and score (0 to 1).

    Texts that are null or have no letter, and all texts without a model, are ``und`` with
    score 0. One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            column = batch.column("text")
            language = np.full(batch.num_rows, "und", object)
            score = np.zeros(batch.num_rows)
            if shared.value is not None:
                for first, data, offsets in pieces(column):
                    rows = slice(first, first + len(offsets) - 1)
                    language[rows], score[rows] = shared.value.predict(features(data, offsets))
            for i, text in enumerate(column):
                if not _LETTER.search(text.as_py() or ""):
                    language[i], score[i] = "und", 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double")
