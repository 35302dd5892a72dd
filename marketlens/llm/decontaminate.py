"""Find benchmark passages in documents by multi-pattern search over words.

Every run of ten words of a benchmark item is a pattern. The search looks at the last words
of the place where a pattern could end. A table tells how far it can move on from there; most
word blocks occur in no pattern, so most of a text is skipped. Where the shift is zero, the
patterns that end in that block are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import text_bytes

#: Consecutive words of an item that count as a passage of it.
WINDOW = 10
#: Words in a block of the shift table.
BLOCK = 3
#: Bytes of benchmark text whose patterns one search holds; more are searched in turn.
PATTERN_BYTES = 16 << 20

#: Lower case for A to Z; everything else below 128 but digits and letters parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: bytes) -> tuple[bytes, ...]:
    return tuple(text.translate(_WORD_BYTES).split())


class PassageSearch:
    """Finds all windows of the given items; ``items`` are (label or None, text) pairs."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        patterns: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for label, text in items:
            words = words_of(text)
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                patterns[size][words[i:i + size]].update([] if label is None else [label])
        self.tables = [self._table(size, found) for size, found in sorted(patterns.items())]

    @staticmethod
    def _table(size: int, patterns: dict[tuple, set[str]]):
        block = min(BLOCK, size)
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, tuple[str, ...]]] = defaultdict(dict)
        for pattern, labels in patterns.items():
            for end in range(block, size + 1):
                part = pattern[end - block:end]
                shifts[part] = min(shifts.get(part, size), size - end)
            buckets[pattern[size - block:]][pattern] = tuple(sorted(labels))
        return size, block, shifts, dict(buckets)

    def find(self, words: tuple[bytes, ...]) -> tuple[list[tuple[int, int]], set[str]]:
        """Where windows occur, as (first word, end), and the labels of their items."""
        places, labels = [], set()
        for size, block, shifts, buckets in self.tables:
            longest, end, n = size - block + 1, size, len(words)
            while end <= n:
                part = words[end - block:end]
                shift = shifts.get(part, longest)
                if shift:
                    end += shift
                    continue
                found = buckets[part].get(words[end - size:end])
                if found is not None:
                    places.append((end - size, end))
                    labels.update(found)
                end += 1
        return places, labels


def _covered(places: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The places joined into runs that don't touch."""
    runs: list[dict[str, int]] = []
    for start, end in sorted(places):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    return runs


def _item_blocks(benchmark: DataFrame) -> list[list[tuple[str | None, bytes]]]:
    """The items in lists whose texts hold about ``PATTERN_BYTES`` at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("label"), "text").filter(
        "text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // PATTERN_BYTES + 1
    block = F.pmod(F.xxhash64("label", "text"), F.lit(n))
    return [[(r.label, r.text.encode()) for r in items.filter(block == k).collect()] for k in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search every whole text of ``docs`` for the windows of all ``benchmark`` items.

    Returns one row per row of ``docs``: doc_id, n_words, hits (runs of word positions
    covered by windows, as start and exclusive end) and items (the item_ids found, as sorted
    strings). An item of fewer than ten words is one window; items and documents without
    words match nothing. Items without an id count in hits but not in items. A benchmark beyond
    ``PATTERN_BYTES`` is searched in several passes, none of which shuffles the documents.
    """
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ("doc_id {}, {}n_words bigint, hits array<struct<start:bigint,end:bigint>>, "
               "items array<string>")
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("hits"),
        F.array().cast("array<string>").alias("items"))

    def searcher(items, keep_text):
        tables = docs.sparkSession.sparkContext.broadcast(PassageSearch(items))

        def search(batches):
            for batch in batches:
                data, offsets = text_bytes(batch.column("text"))
                n_words, hits, labels = [], [], []
                earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())
                for i, (runs, known) in enumerate(earlier):
                    words = words_of(data[offsets[i]:offsets[i + 1]].tobytes())
                    places, new = tables.value.find(words)
                    n_words.append(len(words))
                    hits.append(_covered(places + [(r["start"], r["end"]) for r in runs]))
                    labels.append(sorted(new.union(known)))
                out = {"doc_id": batch.column("doc_id")}
                if keep_text:
                    out["text"] = batch.column("text")
                out |= {"n_words": pa.array(n_words, pa.int64()), "hits": pa.array(hits, pa.list_(run)),
                        "items": pa.array(labels, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(out)

        return search

    blocks = _item_blocks(benchmark)
    for k, items in enumerate(blocks):
        more = k + 1 < len(blocks)
        found = found.mapInArrow(
            searcher(items, more), columns.format(id_type, "text string, " if more else ""))
    return found
