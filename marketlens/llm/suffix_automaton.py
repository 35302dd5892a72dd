"""Suffix automata: which runs of a text occur anywhere in a reference, and how long they are."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """Knows every run of symbols of ``sequences``, which are lists of integers.

    Its states and moves are kept as arrays, which travel well; ``start`` turns them into the
    form that ``matches`` looks up.
    """

    def __init__(self, sequences: list[list[int]]):
        self.symbols = {s: i for i, s in enumerate(sorted(set().union(*sequences)))}
        links, lengths, moves = [-1], [0], [{}]
        last = 0
        for number, sequence in enumerate(sequences):
            # A symbol of its own ends each sequence, so that no run spans two of them.
            for symbol in [*map(self.symbols.__getitem__, sequence), -1 - number]:
                state, at = len(links), last
                links.append(0)
                lengths.append(lengths[last] + 1)
                moves.append({})
                while at != -1 and symbol not in moves[at]:
                    moves[at][symbol] = state
                    at = links[at]
                if at != -1:
                    target = moves[at][symbol]
                    if lengths[target] > lengths[at] + 1:
                        copy = len(links)
                        links.append(links[target])
                        lengths.append(lengths[at] + 1)
                        moves.append(dict(moves[target]))
                        while at != -1 and moves[at].get(symbol) == target:
                            moves[at][symbol] = copy
                            at = links[at]
                        links[target] = target = copy
                    links[state] = target
                last = state
        self.links, self.lengths = np.array(links, np.int32), np.array(lengths, np.int32)
        n = len(self.symbols)
        flat = [(state * n + s, t) for state, out in enumerate(moves) for s, t in out.items() if s >= 0]
        self.keys, self.targets = np.array(flat, np.int64).reshape(-1, 2).T.copy()

    def start(self) -> None:
        self.alphabet = np.array(list(self.symbols), np.uint64)
        self.moves = dict(zip(self.keys.tolist(), self.targets.tolist()))
        self.links, self.lengths = self.links.tolist(), self.lengths.tolist()

    def matches(self, text: np.ndarray, least: int) -> np.ndarray:
        """Where in ``text`` a run of ``least`` symbols ends that the reference holds."""
        known = np.isin(text, self.alphabet)
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        ends = []
        moves, links, lengths, n = self.moves, self.links, self.lengths, len(self.symbols)
        # Runs of fewer known symbols can't match.
        for first, end in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
            state = length = 0
            for i, symbol in enumerate(map(self.symbols.__getitem__, text[first:end].tolist()), first + 1):
                after = moves.get(state * n + symbol)
                while after is None:  # the root moves on every known symbol
                    state = links[state]
                    length = lengths[state]
                    after = moves.get(state * n + symbol)
                state = after
                length += 1
                if length >= least:
                    ends.append(i)
        return np.array(ends, np.int64)
