"""Sparse 0/1 matrices in compressed rows, and their products row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Row i has ones in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Rows:
        """Row i covers the next ``lengths[i]`` columns, from where row i - 1 ends."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), self.row_of_each()[order], len(self.starts) - 1)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product's entries as row, column and value, in order.

        Each column of a row picks a row of ``other``; the picked rows are merged and counted.
        """
        firsts, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        rows = np.repeat(self.row_of_each(), sizes)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        cells, values = np.unique(
            rows * other.width + other.columns[np.repeat(firsts, sizes) + within], return_counts=True)
        return *np.divmod(cells, max(1, other.width)), values
