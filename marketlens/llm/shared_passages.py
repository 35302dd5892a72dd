"""Remove every passage of many words that occurs more than once in the corpus.

Passages that occur often become a reference, which suffix automata hold in shards. There can only
be so many of them, so the automata are broadcast and all documents stream through them. That
also keeps the rest even: windows that no automaton knows are grouped by fingerprint, and none
of them is common enough to fill a group.
"""

from __future__ import annotations

import pickle
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import pieces
from marketlens.llm.common import stored
from marketlens.llm.fingerprints import Fingerprints
from marketlens.llm.suffix_automaton import SuffixAutomaton

#: At most so many different windows are common.
COMMON_WINDOWS = 1 << 19
#: Words of reference that one automaton holds on average.
SHARD_WORDS = 1 << 17
#: Windows that a group holds on average, and the fewest groups.
BUCKET_KEYS, BUCKETS = 1 << 21, 64
#: Bytes of text whose words a task holds at once; their arrays take about 50 times as much.
PIECE_BYTES = 1 << 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Words:
    """The words of some whole texts and the fingerprints of their windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        inside = np.concatenate([[False], ~_BLANK[data], [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.firsts = np.searchsorted(starts, offsets)
        self.prints = Fingerprints(data).of(starts, ends)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.firsts))
        n = max(0, len(starts) - length + 1)
        #: First words of all windows, the texts they are in and their fingerprints.
        self.at = np.flatnonzero(text[:n] == text[length - 1:])
        self.text = text[self.at]
        self.keys = Fingerprints(self.prints).of(self.at, self.at + length)

    def of_text(self, i: int) -> np.ndarray:
        return self.prints[self.firsts[i]:self.firsts[i + 1]]


def _repeated_here(length: int):
    """Windows that recur within a piece of the corpus, with their counts there."""
    def count(batches):
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                words = _Words(data, offsets, length)
                keys, once, counts = np.unique(words.keys, return_index=True, return_counts=True)
                more = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[more].view(np.int64)), pa.array(counts[more]),
                     pa.array(rows[first + words.text[once[more]]])], ["key", "n", "row"])
    return count


def _passages(length: int):
    """The words, as fingerprints, of all runs of windows whose ``keys`` are given."""
    def cut(batches):
        for batch in batches:
            found = []
            for i, keys in enumerate(batch.column("keys").to_pylist()):
                _, data, offsets = next(pieces(batch.column("text").slice(i, 1)))
                words = _Words(data, offsets, length)
                common = np.isin(words.keys, np.array(keys, np.int64).view(np.uint64))
                for a, b in np.flatnonzero(np.diff(common, prepend=False, append=False)).reshape(-1, 2).tolist():
                    found.append(words.prints[a:b + length - 1].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["passage"])
    return cut


def _automaton(table: pa.Table) -> pa.Table:
    passages = [np.frombuffer(p, np.uint64).tolist() for p in table.column("passage").to_pylist()]
    return pa.table({"automaton": pa.array([pickle.dumps(SuffixAutomaton(passages))], pa.binary())})


def _reference(texts: DataFrame, length: int, n_bytes: int, most: int) -> list[bytes]:
    """Automata of the passages whose windows occur so often that at most ``most`` can."""
    often = max(2, -(-n_bytes // (2 * most)))  # a word and its blank take two bytes or more
    common = texts.mapInArrow(_repeated_here(length), "key bigint, n bigint, row bigint").groupBy("key").agg(
        F.sum("n").alias("n"), F.min("row").alias("row")).filter(F.col("n") >= often)
    held = stored(common, "common-windows").groupBy("row").agg(F.collect_list("key").alias("keys"))
    passages = stored(texts.join(held, "row").select("text", "keys").mapInArrow(
        _passages(length), "passage binary").distinct(), "common-passages")
    n_words = (passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) // 8
    shard = F.pmod(F.xxhash64("passage"), F.lit(n_words // SHARD_WORDS + 1))
    return [r.automaton for r in passages.groupBy(shard.alias("shard")).applyInArrow(
        _automaton, "automaton binary").collect()]


class _Matcher:
    """Tells which windows the broadcast automata know."""

    def __init__(self, shared):
        self.automata = [pickle.loads(a) for a in shared.value]
        for automaton in self.automata:
            automaton.start()

    def known(self, words: _Words, i: int, length: int) -> np.ndarray:
        """Which windows of text ``i`` lie in a match of ``length`` words or more."""
        text = words.of_text(i)
        found = np.zeros(max(0, len(text) - length + 1), bool)
        for automaton in self.automata:
            found[automaton.matches(text, length) - length] = True
        return found


def _unknown(shared, length: int, buckets: int):
    """Deal the windows that no automaton knows to buckets by their fingerprints."""
    def deal(batches):
        matcher = _Matcher(shared)
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                words = _Words(data, offsets, length)
                known = np.concatenate([np.zeros(0, bool), *(
                    matcher.known(words, i, length) for i in range(len(offsets) - 1))])
                keys, owners = words.keys[~known], rows[first + words.text[~known]]
                bucket = (keys % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket[p[0]] for p in parts], pa.int32()),
                     pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     pa.array([owners[p].tobytes() for p in parts], pa.binary())], ["bucket", "keys", "rows"])
    return deal


def _recurring(table: pa.Table) -> pa.Table:
    """The windows of a bucket that occur more than once, by the rows that hold them."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.int64)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = order[np.append(same, False) | np.insert(same, 0, False)] if len(keys) else order
    again = again[np.argsort(rows[again], kind="stable")]
    edges = np.flatnonzero(np.diff(rows[again])) + 1
    groups = np.split(again, edges) if len(again) else []
    return pa.table({"row": pa.array([rows[g[0]] for g in groups], pa.int64()),
                     "keys": pa.array([keys[g].tobytes() for g in groups], pa.binary())})


def _cleaned(shared, length: int):
    """Drop the words of all known and recurring windows; describe what stays."""
    def clean(batches):
        matcher = _Matcher(shared)
        for batch in batches:
            recurring = batch.column("recurring").to_pylist()
            for first, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                words = _Words(data, offsets, length)
                firsts = np.searchsorted(words.text, np.arange(len(offsets)))
                n_words, removed, kept = [], [], []
                for i in range(len(offsets) - 1):
                    gone = matcher.known(words, i, length)
                    if recurring[first + i]:
                        gone |= np.isin(words.keys[firsts[i]:firsts[i + 1]],
                                        np.frombuffer(b"".join(recurring[first + i]), np.uint64))
                    text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    starts = np.flatnonzero(gone)
                    depth = np.bincount(starts, minlength=len(text) + 1) - np.bincount(
                        starts + length, minlength=len(text) + 1)
                    stays = np.cumsum(depth[:len(text)]) == 0
                    n_words.append(len(text))
                    removed.append(len(text) - int(stays.sum()))
                    kept.append(sha256(b" ".join(compress(text, stays.tolist()))).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n_words)), pa.array(n_words, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256"])
    return clean


def remove_shared(docs: DataFrame, length: int = 35, most_common: int = COMMON_WINDOWS) -> DataFrame:
    """Remove each word of ``docs`` in a window of ``length`` words that occurs anywhere else too.

    Words are parted by ASCII white space. Windows never cross texts, and are judged on the texts
    as given. The first occurrence goes as well. Every row is a text of its own, also if its doc_id is
    null or repeated. Returns one row per row of ``docs``: doc_id, n_words, n_removed and
    kept_sha256 of the words that stay, joined by single blanks. Null texts have no words.

    Automata hold at most ``most_common`` different windows, the most frequent kind.
    """
    # Rows that agree in both columns share a key. Their windows all occur twice, so nothing is lost.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    narrow = texts.select("row", "text")
    shared = docs.sparkSession.sparkContext.broadcast(_reference(narrow, length, n_bytes, most_common))

    buckets = n_bytes // (6 * BUCKET_KEYS) + BUCKETS
    recurring = stored(
        narrow.mapInArrow(_unknown(shared, length, buckets), "bucket int, keys binary, rows binary")
        .groupBy("bucket").applyInArrow(_recurring, "row bigint, keys binary"), "recurring-windows")
    held = recurring.groupBy("row").agg(F.collect_list("keys").alias("recurring"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(held, "row", "left").select("doc_id", "text", "recurring").mapInArrow(
        _cleaned(shared, length), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string")
