"""Find credentials in texts with one automaton for all rules.

The rules' regular expressions are compiled together: a nondeterministic automaton, subset
construction over classes of equivalent bytes, then minimisation into one transition array.
It reads each byte once, whatever the number of rules, and advances many runs of text at a
time. Texts in which it fires are rare; only there do the rules' own expressions find the
exact spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrow_text import pieces


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` gives the spans, leftmost first; a span counts if ``group`` is at least
    ``least`` bytes long. ``trigger`` matches somewhere within every span that counts.
    """

    kind: str
    pattern: bytes
    trigger: bytes
    group: int = 0
    least: int = 0


_KEYWORD = rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _KEYWORD + rb"([A-Za-z0-9+/_.=-]+)", _KEYWORD + rb"[A-Za-z0-9+/_.=-]", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]+", rb"AKIA[A-Z0-9]", 0, 16),
    Rule("hex", rb"[0-9a-f]+", rb"[0-9a-f]{32}", 0, 32),
)
FURTHER_RULES = (
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
         rb"\.eyJ[A-Za-z0-9_-]"),
    Rule("code_host", rb"gh[oprsu]_[A-Za-z0-9]+", rb"gh[oprsu]_[A-Za-z0-9]", 0, 40),
)


class _Nfa:
    """States with moves on sets of bytes and free moves; 0 is the start."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free: list[list[int]] = [[]]

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, start: int, fold: bool) -> int:
        """Append the parsed expression after ``start``; returns its last state."""
        for op, arg in parsed:
            if op is ops.SUBPATTERN:
                start = self.add(arg[3], start, fold)
            elif op is ops.BRANCH:
                end = self.state()
                for choice in arg[1]:
                    self.free[self.add(choice, start, fold)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                least, most, part = arg
                for _ in range(least):
                    start = self.add(part, start, fold)
                if most is ops.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(part, loop, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(part, start, fold)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.moves[start].append((_byte_set(op, arg, fold), end))
                start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_set(op, arg, fold: bool) -> frozenset[int]:
    if op is ops.LITERAL:
        found = {arg}
    elif op is ops.IN:
        found = set()
        for kind, value in arg:
            if kind is ops.LITERAL:
                found.add(value)
            elif kind is ops.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"not supported in a trigger: {kind}")
    else:
        raise ValueError(f"not supported in a trigger: {op}")
    if fold:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class Automaton:
    """Tells in one pass whether any trigger occurs.

    ``classes`` maps each byte to its class, ``table[state, class]`` gives the next state.
    State 0 is the start, ``fired`` is never left. After a byte of ``resets`` no trigger is
    under way, so texts can be cut there. ``shortest`` is the least length of an occurrence.
    """

    def __init__(self, triggers: list[bytes]):
        nfa = _Nfa()
        nfa.moves[0].append((frozenset(range(256)), 0))
        last = nfa.state()
        for trigger in triggers:
            parsed = regex_parser.parse(trigger)
            nfa.free[nfa.add(parsed, 0, bool(parsed.state.flags & re.IGNORECASE))].append(last)

        sets = sorted({m for moves in nfa.moves for m, _ in moves}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.classes = np.array(
            [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
        examples = [int(np.argmax(self.classes == c)) for c in range(len(kinds))]

        start = nfa.closure([0])
        numbers, rows, todo = {start: 0}, [], [start]
        for states in todo:  # grows while it is read
            row = []
            for byte in examples:
                to = nfa.closure({t for s in states for m, t in nfa.moves[s] if byte in m})
                to = frozenset([last]) if last in to or last in states else to
                if to not in numbers:
                    numbers[to] = len(numbers)
                    todo.append(to)
                row.append(numbers[to])
            rows.append(row)
        self.table, self.fired = _minimised(np.array(rows), numbers.get(frozenset([last]), -1))
        moving = np.delete(self.table, self.fired, axis=0)
        self.resets = np.flatnonzero((moving == 0).all(axis=0)[self.classes])
        self.shortest, reached = 0, {0}
        while self.fired not in reached:
            reached = set(self.table[list(reached)].ravel().tolist())
            self.shortest += 1

    def fires(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The numbers of the texts in which a trigger occurs."""
        is_reset = np.zeros(256, bool)
        is_reset[self.resets] = True
        # A run lasts until a reset or its text's end.
        edges = np.unique(np.concatenate([offsets, np.flatnonzero(is_reset[data]) + 1]))
        begins, lengths = edges[:-1], np.diff(edges)
        worth = np.flatnonzero(lengths >= self.shortest)
        worth = worth[np.argsort(-lengths[worth], kind="stable")]
        begins, lengths = begins[worth], lengths[worth]
        n_classes = self.table.shape[1]
        kinds = self.classes[data]
        table = (self.table * n_classes).astype(np.int32).ravel()  # states as row starts
        state = np.zeros(len(begins), np.int32)
        active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        for step, n in enumerate(active.tolist()):
            state[:n] = table[state[:n] + kinds[begins[:n] + step]]
        hit = begins[state == self.fired * n_classes]
        return np.unique(np.searchsorted(offsets, hit, side="right") - 1)


def _minimised(table: np.ndarray, fired: int) -> tuple[np.ndarray, int]:
    """Merge states that no continuation tells apart; the start stays state 0."""
    group = (np.arange(len(table)) == fired).astype(np.int64)
    while True:
        _, first, finer = np.unique(
            np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == len(np.unique(group)):
            break
        group = finer
    order = np.argsort(first)  # the start is the first row
    rank = np.argsort(order)
    return rank[finer[table[first[order]]]], int(rank[finer[fired]])


def spans_of(text: bytes, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every span that counts, in order, as code points."""
    found = [
        (m.start(), k, m.end())
        for k, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text)
        if len(m.group(rule.group)) >= rule.least
    ]
    if not found:
        return []
    raw = np.frombuffer(text, np.uint8)
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [(int(points[a]), k, int(points[b])) for a, k, b in sorted(found)]


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """Every secret in every whole text of ``docs``.

    Returns one row per row of ``docs``: doc_id and secrets, an array of (kind, start, end)
    in order of start, then of ``rules``. Offsets count code points, the end is exclusive.
    Null and empty texts have none. Spans of different kinds may overlap.
    """
    automaton = Automaton([r.trigger for r in rules])
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches):
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, data, offsets in pieces(batch.column("text")):
                for i in automaton.fires(data, offsets).tolist():
                    text = data[offsets[i]:offsets[i + 1]].tobytes()
                    found[first + i] = [
                        {"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans_of(text, rules)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
