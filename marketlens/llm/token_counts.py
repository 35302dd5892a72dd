"""Count tokens without keeping them.

Texts are cut wherever the tokenizer's own word split always falls, so that the parts' counts
add up to the count of the whole text. Most parts recur all the time: a task encodes each
distinct one once, in batches of about equal bytes, and keeps only its length.
"""

from __future__ import annotations

import os
import re
import sys
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrow_text import pieces

#: Bytes of parts that one call encodes.
BATCH_BYTES = 1 << 18
#: Memory that the parts of known length may take in a worker; beyond it, it starts afresh.
KNOWN_BYTES = 1 << 27
#: Memory of a part's entry beside its text.
ENTRY_BYTES = 64

#: Before a single blank between two visible characters. Byte-level encodings begin a new
#: word there, whatever surrounds it.
_SAFE = re.compile(r"(?<=\S)(?= \S)")


class TokenLengths:
    """Token counts of texts, by the tokenizer in a JSON file."""

    def __init__(self, path: str, known_bytes: int = KNOWN_BYTES):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_bytes = known_bytes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.held = 0

    def _encode(self, parts: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        self.known.update(zip(parts, map(len, encoded)))
        self.held += sum(map(sys.getsizeof, parts)) + ENTRY_BYTES * len(parts)

    def learn(self, parts: set[str]) -> None:
        """Encode the parts whose lengths aren't known yet."""
        if self.held > self.known_bytes:
            self._forget()
        batch, size = [], 0
        for part in sorted(parts - self.known.keys(), key=len):
            batch.append(part)
            size += len(part)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def of(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without special tokens added around it."""
        cut = [_SAFE.split(text) for text in texts]
        self.learn(set().union(*cut))
        return [sum(map(self.known.__getitem__, parts)) for parts in cut]


@lru_cache(maxsize=1)
def _lengths(path: str) -> TokenLengths:
    """One per worker, so that known lengths last from batch to batch."""
    return TokenLengths(path)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of every whole text of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level encoding that every
    executor can open. Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8) and
    n_tokens. Null and empty texts have no tokens. Strings of special tokens inside a text
    are treated as the file says.
    """

    def count(batches):
        lengths = _lengths(tokenizer_file)
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array(offsets[1:] - offsets[:-1], pa.int64()), pa.array(lengths.of(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
