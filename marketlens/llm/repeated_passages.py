"""Find every passage that occurs earlier in the corpus, to the byte.

A difference cover picks few positions of every text, so that any two equal passages hold a
picked position at the same place, whatever their offsets. The texts at these positions are
compared first: a passage whose samples are all unique can't repeat and is left out. For the
remaining positions, fingerprints of the next ``length`` bytes are dealt to buckets and grouped
bucket by bucket, which bounds memory. Of positions with equal fingerprints the earliest stays.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import pieces
from marketlens.llm.common import stored
from marketlens.llm.fingerprints import Fingerprints, mixed

#: Every difference modulo ``CYCLE`` is that of two numbers in ``COVER``.
CYCLE, COVER = 73, (0, 1, 3, 7, 15, 31, 36, 54, 63)
#: Keys that a bucket holds on average, and the fewest buckets.
BUCKET_KEYS, BUCKETS = 1 << 20, 64
#: The suffix buckets are sorted in so many passes, which divides the disk they take.
PASSES = 2
PIECE_BYTES = 2 << 20

_KEYS = "bucket int, ids binary, contents binary, counts binary, places binary, keys binary"
_FOUND = "doc_id bigint, places binary"


class _Piece:
    """Some whole texts in order of doc_id, each different text once."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        self.prints = Fingerprints(data)
        self.offsets, self.ids = offsets, ids
        self.contents = self.prints.of(offsets[:-1], offsets[1:])
        self.texts = np.sort(np.unique(self.contents, return_index=True)[1])

    def rows(self, bucket: np.ndarray, at: np.ndarray, keys: np.ndarray | None):
        """A row per bucket with the documents, places and keys of the positions ``at``."""
        if len(bucket) and bucket.max() < 1 << 16:
            bucket = bucket.astype(np.uint16)  # sorts in linear time
        order = np.argsort(bucket, kind="stable")
        bucket, at = bucket[order].astype(np.int32), at[order]
        text = np.searchsorted(self.offsets, at, side="right") - 1
        places = (at - self.offsets[text]).astype(np.uint32)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            turns = np.concatenate([[0], np.flatnonzero(text[a + 1:b] != text[a:b - 1]) + 1])
            own, counts = text[a:b][turns], np.diff(turns, append=b - a)
            yield (int(bucket[a]), self.ids[own].tobytes(), self.contents[own].tobytes(),
                   counts.astype(np.int64).tobytes(), _packed(places[a:b]),
                   b"" if keys is None else keys[order[a:b]].tobytes())


def _packed(places: np.ndarray) -> bytes:
    """Steps between places: mostly ones, which compress well."""
    return np.diff(places, prepend=np.uint32(0)).astype(np.uint32).tobytes()


def _unpacked(places: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(places, np.uint32), dtype=np.uint32)


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _KEYS.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def _cover_places(longest: int) -> np.ndarray:
    return (np.arange(0, longest + 1, CYCLE)[:, None] + np.array(COVER)).ravel()


def _sampled(length: int, buckets: int):
    """Send each cover sample's key once per piece; samples that repeat within it are sent as found."""
    size = length - CYCLE + 1

    def send(batches):
        for batch in map(_in_order, batches):
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                piece = _Piece(ids[first:first + len(offsets) - 1], data, offsets)
                cover = _cover_places(int(np.diff(offsets).max()))
                last = np.diff(offsets)[piece.texts] - size
                at = np.concatenate([np.zeros(0, np.int64), *(
                    cover[:np.searchsorted(cover, end, side="right")] + offsets[k]
                    for k, end in zip(piece.texts.tolist(), last.tolist()))])
                keys = piece.prints.of(at, at + size)
                _, once, which, counts = np.unique(
                    keys, return_index=True, return_inverse=True, return_counts=True)
                again = at[counts[which] > 1]
                once.sort()
                bucket = ((keys[once] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                yield _batch([*piece.rows(bucket, at[once], keys[once].astype(np.uint32)),
                              *piece.rows(np.full(len(again), first % buckets, np.int32), again, None)])
    return send


def _repeated(key_type, with_first: bool):
    """Sort one bucket; return the places of keys that occur more than once in different texts.

    ``with_first`` also returns the earliest occurrence of each.
    """
    def find(table: pa.Table) -> pa.Table:
        out: list[tuple[int, bytes]] = []

        def report(ids, places):
            edges = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1, append=ids[-1:] + 1)) if len(ids) else []
            out.extend((int(ids[a]), _packed(places[a:b])) for a, b in zip(edges[:-1], edges[1:]))

        parts = []
        for row in table.select(["ids", "contents", "counts", "places", "keys"]).to_pylist():
            ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)
            if row["keys"]:
                parts.append((ids, np.frombuffer(row["contents"], np.uint64), counts,
                              _unpacked(row["places"]), np.frombuffer(row["keys"], key_type)))
            else:
                report(np.repeat(ids, counts), _unpacked(row["places"]))
        if parts:
            ids, contents, counts, places, keys = map(np.concatenate, zip(*parts))
            # Of equal texts only the first counts: the others repeat it as a whole.
            by_content = np.lexsort((ids, contents))
            copy = np.zeros(len(ids), bool)
            same_text = contents[by_content][1:] == contents[by_content][:-1]
            copy[by_content[1:][same_text & (ids[by_content][1:] != ids[by_content][:-1])]] = True
            on = np.repeat(~copy, counts)
            rank = np.repeat(np.unique(ids, return_inverse=True)[1], counts)[on]
            places, keys, ids = places[on], keys[on], np.repeat(ids, counts)[on]
            when = (rank.astype(np.uint64) << np.uint64(32)) | places
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
            earliest = np.minimum.reduceat(when[order], starts)[group]
            later = when[order] != earliest
            if with_first:
                later = np.logical_or.reduceat(later, starts)[group]
            found = np.sort(order[later])
            found = found[np.argsort(when[found], kind="stable")]
            report(ids[found], places[found])
        return pa.table({"doc_id": pa.array([i for i, _ in out], pa.int64()),
                         "places": pa.array([p for _, p in out], pa.binary())})
    return find


def _marked(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the half-open ranges."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _all_places(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([_unpacked(p) for p in parts]).astype(np.int64)


def _suffixes(length: int, buckets: int, turn: int):
    """Send the keys of all positions near repeated samples whose bucket has its ``turn``.

    The bucket follows from the least sample within the passage. Neighbours mostly share it,
    which keeps their places compact.
    """
    size = length - CYCLE + 1

    def send(batches):
        for batch in map(_in_order, batches):
            ids, samples = batch.column("doc_id").to_numpy(), batch.column("samples").to_pylist()
            for first, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                piece = _Piece(ids[first:first + len(offsets) - 1], data, offsets)
                near = []
                for k in piece.texts.tolist():
                    n = int(offsets[k + 1] - offsets[k])
                    p = _all_places(samples[first + k])
                    marks = _marked(n, np.maximum(p - CYCLE + 1, 0), p + 1)
                    near.append(np.flatnonzero(marks[:max(0, n - length + 1)]) + offsets[k])
                at = np.concatenate([np.zeros(0, np.int64), *near])
                least = piece.prints.rolling(size)
                width = 1
                while width < CYCLE:
                    step = min(width, CYCLE - width)
                    least = np.minimum(least[:len(least) - step], least[step:])
                    width += step
                bucket = (mixed(least[at].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
                own = bucket % PASSES == turn
                at, bucket = at[own], bucket[own]
                keys = piece.prints.of(at, at + length)
                once = np.sort(np.unique(keys, return_index=True)[1])
                again = np.delete(at, once)
                yield _batch([*piece.rows(bucket[once], at[once], keys[once]),
                              *piece.rows(np.full(len(again), first % buckets, np.int32), again, None)])
    return send


def _cleaned(length: int):
    """Drop the bytes of all found passages; describe what was dropped and what stays."""
    def clean(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text").cast(pa.binary()), batch.column("places").to_pylist()):
                data = np.frombuffer(text.as_py(), np.uint8)
                starts = _all_places(places)
                gone = _marked(len(data), starts, starts + length)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((int(gone.sum()), spans, sha256(data[~gone].tobytes()).hexdigest()))
            removed, spans, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_removed", "n_spans", "kept_sha256"])
    return clean


def remove_repeated(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of ``docs`` that a passage of ``length`` bytes covers which occurs earlier.

    Earlier means in a smaller doc_id, or further ahead in the same text. Occurrences are
    judged on the texts as given and never cross texts; they may overlap. Returns one row
    per row of ``docs``: doc_id, n_bytes (UTF-8), n_removed, n_spans (runs of removed bytes)
    and kept_sha256 of what stays. Null texts are empty. Rows that repeat a doc_id with the
    same text are one document; rows without a doc_id are left whole. ``length`` must be at
    least ``CYCLE`` plus 7, so that cover samples tell texts apart.
    """
    if length < CYCLE + 7:
        raise ValueError(f"length must be at least {CYCLE + 7}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = stored(texts.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("content")), "text-sizes")
    n_keys = (sizes.agg(F.sum("n_bytes")).first()[0] or 0) * len(COVER) // CYCLE
    buckets = n_keys // BUCKET_KEYS + BUCKETS

    named = texts.filter("doc_id is not null")
    samples = named.mapInArrow(_sampled(length, buckets), _KEYS).groupBy("bucket").applyInArrow(
        _repeated(np.uint32, with_first=True), _FOUND)
    marked = stored(samples, "repeated-samples").groupBy("doc_id").agg(F.collect_list("places").alias("samples"))
    suspects = stored(named.join(marked, "doc_id"), "suspect-texts")

    found = None
    for turn in range(PASSES):
        part = stored(suspects.mapInArrow(_suffixes(length, buckets, turn), _KEYS).groupBy("bucket").applyInArrow(
            _repeated(np.uint64, with_first=False), _FOUND), "repeated-passages")
        found = part if found is None else found.union(part)
    places = found.groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    cleaned = suspects.select("doc_id", "text").join(places, "doc_id").mapInArrow(
        _cleaned(length), "doc_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ).dropDuplicates(["doc_id"])

    firsts = sizes.groupBy("content").agg(F.min("doc_id").alias("first"))
    copy = F.coalesce((F.col("doc_id") > F.col("first")) & (F.col("n_bytes") >= length), F.lit(False))
    return sizes.join(firsts, "content").join(cleaned, "doc_id", "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "content")).alias("kept_sha256"))
