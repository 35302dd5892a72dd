"""Align the tokens that two tokenizers make of the same text, through the bytes they cover.

A token's row in an incidence matrix has a one for each byte that it covers. The product of one
tokenizer's matrix with the other's transpose gives every pair of tokens that overlap. Where two
tokens end at the same byte, a group ends. The groups' own incidence matrices list their tokens.

Texts are cut where both tokenizers always begin a new word. Most parts recur all the time, so a
task aligns each distinct one once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import pieces
from marketlens.llm.common import stored
from marketlens.llm.sparse import Rows

#: Bytes of parts and alignments that a worker keeps; beyond them it starts afresh.
KNOWN_BYTES = 64 << 20

#: Before a single blank between two visible characters.
_SAFE = re.compile(r"(?<=\S)(?= \S)")

_FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_shared")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignments:
    """Alignments of text parts, by a byte-level ``tokenizers`` file and a ``sentencepiece`` model."""

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.a = Tokenizer.from_file(file_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        self.bytes_a = {i: bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_file=file_b)
        self.size_b = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self._forget()

    def _forget(self) -> None:
        self.held, self.known, self.groups = 0, {}, []
        self.figures, self.link_starts, self.links = np.zeros((0, 6), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: set[str]) -> None:
        """Align the parts that aren't known yet. Each begins with a blank."""
        if self.held > KNOWN_BYTES:
            self._forget()
        new = sorted(parts - self.known.keys())
        if not new:
            return
        ids_a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        ids_b = self.b.encode([part[1:] for part in new], num_threads=1)  # the model adds the blank
        bad = np.zeros(len(new), np.int64)
        for i, part in enumerate(new):
            text = part.encode()
            if b"".join(map(self.bytes_a.__getitem__, ids_a[i])) != text or \
                    b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != text:
                bad[i], ids_a[i], ids_b[i] = 1, [], []
        self._add(new, ids_a, ids_b, bad)

    def _add(self, new: list[str], ids_a: list[list[int]], ids_b: list[list[int]], bad: np.ndarray) -> None:
        counts = [np.fromiter(map(len, ids), np.int64, len(new)) for ids in (ids_a, ids_b)]
        a, b = (np.fromiter((t for ids in side for t in ids), np.int64) for side in (ids_a, ids_b))
        cover_a = Rows.of_lengths(np.fromiter((len(self.bytes_a[t]) for t in a.tolist()), np.int64, len(a)))
        cover_b = Rows.of_lengths(np.fromiter((len(self.bytes_b[t]) for t in b.tolist()), np.int64, len(b)))
        left, right, _ = cover_a.times(cover_b.transposed())
        ends_a, ends_b = cover_a.starts[1:], cover_b.starts[1:]
        together = ends_a[left] == ends_b[right]
        left, right = left[together], right[together]

        # Each such link ends a group; a token is in the first group that ends with or after it.
        edges = ends_a[left]
        group_a, group_b = np.searchsorted(edges, ends_a), np.searchsorted(edges, ends_b)
        in_a, in_b = (Rows(np.arange(len(g) + 1), g, len(edges)).transposed() for g in (group_a, group_b))
        # How many pairs share a group follows from the row sizes, without listing them all.
        shared = np.diff(in_a.starts) * np.diff(in_b.starts)

        part_of_a = np.repeat(np.arange(len(new)), counts[0])
        part = part_of_a[left]
        n_links = np.bincount(part, minlength=len(new))
        n_shared = np.bincount(part, weights=shared, minlength=len(new)).astype(np.int64)
        texts = self._group_texts(a, b, in_a, in_b)
        first = np.concatenate([[0], np.cumsum(n_links)]).tolist()
        named = [";".join(texts[i:j]) for i, j in zip(first[:-1], first[1:])]

        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.groups += named
        self.figures = np.concatenate([self.figures, np.stack([*counts, n_links, n_links, n_shared, bad], 1)])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + first[1:]])
        self.links = np.concatenate([self.links, a[left] * self.size_b + b[right]])
        self.held += sum(map(len, new)) + sum(map(len, named)) + 200 * len(new) + 8 * len(left)

    @staticmethod
    def _group_texts(a: np.ndarray, b: np.ndarray, in_a: Rows, in_b: Rows) -> list[str]:
        a, b = [str(t) for t in a.tolist()], [str(t) for t in b.tolist()]
        sides = (in_a.starts.tolist(), in_b.starts.tolist())
        return [",".join(a[i:j]) + "|" + ",".join(b[k:m]) for i, j, k, m in zip(
            sides[0][:-1], sides[0][1:], sides[1][:-1], sides[1][1:])]

    def of(self, texts: list[str]) -> list[tuple]:
        """The figures of each text, its groups' digest, its linked id pairs and their counts."""
        cut = [_SAFE.split(" " + text) if text else [] for text in texts]
        self.learn(set().union(*cut))
        found = []
        for parts in cut:
            at = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            *figures, bad = self.figures[at].sum(0).tolist()
            if bad or not parts:
                found.append((*[0] * len(_FIGURES), "", b"", b""))
                continue
            firsts, sizes = self.link_starts[at], self.figures[at, 3]
            steps = np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
            pairs, counts = np.unique(self.links[steps], return_counts=True)
            digest = sha256(";".join(map(self.groups.__getitem__, at.tolist())).encode()).hexdigest()
            found.append((*figures, digest, pairs.tobytes(), counts.tobytes()))
        return found


@lru_cache(maxsize=1)
def _alignments(file_a: str, file_b: str) -> Alignments:
    """One per worker, so that known parts last from batch to batch."""
    return Alignments(file_a, file_b)


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _pair_sums(batches):
    for batch in batches:
        pairs, where = np.unique(_joined(batch.column("pairs")), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, where, _joined(batch.column("counts")))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "n"])


def align(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align both encodings of every whole text of ``docs``, with a blank put before it.

    ``file_a`` is a ``tokenizers`` JSON file of a byte-level encoding, ``file_b`` a
    ``sentencepiece`` model that adds the blank itself. Every executor must be able to open both.
    Special tokens are neither added nor recognised in texts.

    Two tokens are linked where they end at the same byte; there a group of tokens ends too.
    Returns one row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose id pair is the one most often linked in the corpus for its b, ties included),
    count_sum (over links, how often the corpus links their pair), groups_sha256 (of the ids in
    each group, such as ``1,2|3;4|5,6``) and n_shared (token pairs within a group). Texts that are null or
    empty, or that either encoding doesn't give back to the byte, have zeros and an empty digest.
    """
    columns = [f"{c} bigint" for c in _FIGURES]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        known = _alignments(file_a, file_b)
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                texts = [data[i:j].tobytes().decode() for i, j in zip(offsets[:-1], offsets[1:])]
                found = list(zip(*known.of(texts)))
                types = [*[pa.int64()] * len(_FIGURES), pa.string(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *map(pa.array, found, types)],
                    ["doc_id", *_FIGURES, "groups_sha256", "pairs", "counts"])

    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, {', '.join(columns)}, groups_sha256 string, pairs binary, counts binary"), "aligned")

    # Of two tokens that end together, one's bytes end the other's. So a vocabulary has no more
    # pairs than its tokens have bytes, whatever the corpus, and their counts fit a broadcast.
    sums = encoded.select("pairs", "counts").mapInArrow(_pair_sums, "pair bigint, n bigint").groupBy("pair").agg(
        F.sum("n").alias("n")).sort("pair").toPandas()
    pairs, totals = sums["pair"].to_numpy(np.int64), sums["n"].to_numpy(np.int64)
    size_b = _vocabulary_size(file_b)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, totals)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, totals, totals == highest[pairs % size_b]))

    def count(batches):
        pairs, totals, best = shared.value
        for batch in batches:
            n_best, count_sum = [], []
            for own, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                at, counts = np.searchsorted(pairs, np.frombuffer(own, np.int64)), np.frombuffer(counts, np.int64)
                n_best.append(int(counts[best[at]].sum()))
                count_sum.append(int((counts * totals[at]).sum()))
            kept = batch.select(["doc_id", *_FIGURES[:4]]).columns
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                 batch.column("groups_sha256"), batch.column("n_shared")],
                ["doc_id", *_FIGURES[:4], "n_best", "count_sum", "groups_sha256", "n_shared"])

    return encoded.mapInArrow(count, f"doc_id {id_type}, {', '.join(columns[:4])}, n_best bigint, "
                                     "count_sum bigint, groups_sha256 string, n_shared bigint")


def _vocabulary_size(file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=file).get_piece_size()
