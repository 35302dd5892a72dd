"""Group documents whose word shingles mostly agree.

Texts with equal shingle sets are one text from the start. MinHash signatures are cut into
bands; texts that share a band, directly or through others, form a neighbourhood. Within it
pairs with a common band are compared a batch of signature values at a time. After each batch
a pair is dropped once the posterior probability that it reaches the wanted similarity falls
under a chosen miss probability. What survives is verified on the full shingle sets.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import pieces
from marketlens.llm.common import stored
from marketlens.llm.components import components
from marketlens.llm.fingerprints import Fingerprints, mixed

#: A text pair at the limit of 0.8 shares none of 32 bands of 4 values once in 20 million.
BANDS, BAND_SIZE = 32, 4
#: Signature values compared before each decision.
BATCHES = (16, 32, 64, 128)
#: Posterior probability of a true link at which a pair may be dropped.
MISS_PROBABILITY = 1e-7
#: Texts, and shingles, that one side of a comparison holds.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_024, 1 << 20

_SEEDS = np.random.default_rng(7).integers(0, 1 << 64, BANDS * BAND_SIZE, np.uint64) | np.uint64(1)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[32, *range(9, 14)]] = True


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The set of each text's ``size``-word shingles, as sorted 64-bit fingerprints.

    A to Z count as small letters. A text of fewer words is one shingle, one without words
    has none.
    """
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = np.concatenate([[False], ~_IS_BLANK[low], [False]])
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    words = Fingerprints(low).of(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined = mixed(joined + words[i:i + len(joined)] + np.uint64(i))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mixed(np.array([whole ^ word]))[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each set under every hash function; sets must not be empty."""
    if not sets:
        return np.zeros((0, len(_SEEDS)), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    every = np.concatenate(sets)
    out = np.empty((len(sets), len(_SEEDS)), np.uint32)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat(((every * seed) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row."""
    parts = signature.reshape(len(signature), BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_SIZE):
        keys = mixed(keys * np.uint64(31) + parts[:, :, k])
    return keys


def least_matches(percent: int) -> list[int]:
    """For each batch end, the fewest agreeing values with which a pair goes on.

    With a uniform prior, the chance that the similarity is at least t after m of n values
    agreed equals the chance of at most m successes in n + 1 trials of probability t.
    """
    t, out = percent / 100, []
    for n in BATCHES:
        total = m = 0
        while (total := total + comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)) < MISS_PROBABILITY:
            m += 1
        out.append(m)
    return out


def link(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar texts of one comparison.

    ``side`` is the block of each text. With two blocks only pairs across them are compared.
    Pairs that earlier links already connect aren't verified again.
    """
    values = signatures(sets)
    keys = band_keys(values)
    across = side.min() != side.max()
    left = np.flatnonzero(side == side.min())
    right = np.flatnonzero(side == side.max())
    shared = np.zeros((len(left), len(right)), bool)
    for k in range(BANDS):
        shared |= keys[left, k][:, None] == keys[right, k][None, :]
    if not across:
        shared = np.triu(shared, 1)
    i, j = np.nonzero(shared)
    i, j = left[i], right[j]
    agreed, done = np.zeros(len(i), np.int64), 0
    for end, least in zip(BATCHES, least_matches(percent)):
        for k in range(done, end):
            agreed += values[i, k] == values[j, k]
        on = agreed >= least
        i, j, agreed, done = i[on], j[on], agreed[on], end

    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    found = []
    for k in np.argsort(-agreed, kind="stable").tolist():
        a, b = int(i[k]), int(j[k])
        if find(a) == find(b):
            continue
        x, y = sets[a], sets[b]
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            continue
        both = np.sort(np.concatenate([x, y]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        if 100 * common >= percent * (len(both) - common):
            root[find(a)] = find(b)
            found.append((int(ids[a]), int(ids[b])))
    return found


def _sketched(size: int):
    def sketch(batches):
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                sets = shingle_sets(data, offsets, size)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full)).view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "content", "bands"])
    return sketch


def _with_sets(size: int):
    def add(batches):
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                n = len(offsets) - 1
                sets = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, n) for c in ("doc_id", "cluster", "blocks")]
                    + [pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "cluster", "blocks", "shingles"])
    return add


def _linked(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        raw, side = table.column("shingles").to_pylist(), table.column("block").to_numpy()[first]
        found = link(ids, [np.frombuffer(raw[k], np.uint64) for k in first], side, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return compare


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` by near-duplicate text.

    Two texts are linked if their sets of ``shingle``-word shingles have at least ``percent``
    percent of their union in common. Returns one row per row of ``docs``: doc_id,
    n_shingles and component_id, the least doc_id that links lead to. Null texts and texts
    without words are linked with nothing, not even with each other. Rows without a doc_id
    join the group of their text, if it has an id.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketched(shingle), "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"),
        "sketches")
    texts = stored(rows.filter("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "distinct-texts")

    bands = texts.filter("node is not null").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter(
        "least < most")
    near = components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))

    members = near.join(texts.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = near.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    sets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(placed, "doc_id").select(
        "doc_id", "cluster", "blocks", "text").mapInArrow(
        _with_sets(shingle), "doc_id bigint, cluster bigint, blocks int, shingles binary")
    # Every two blocks of a neighbourhood meet in one task, and each block meets itself.
    dealt = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "cluster", "shingles", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = dealt.groupBy("cluster", "low", "high").applyInArrow(_linked(percent), "a bigint, b bigint")

    groups = components(links).withColumnRenamed("component", "group")
    named = texts.join(groups, "node", "left").select("content", F.coalesce("group", "node").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "content").join(named, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
