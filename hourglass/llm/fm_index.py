"""FM-index over a sequence of small integers, searched for many phrases at once.

The index keeps the Burrows-Wheeler transform of the sequence as a wavelet
matrix, whose ranks drive the backward search, and the positions of every
eighth suffix, from which all others are located in at most seven steps.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    length, n = 1, len(sequence)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - length)] = rank[length:] + 1
        pair = rank * (n + 2) + following
        order = np.argsort(pair, kind="stable")
        changes = np.flatnonzero(np.diff(pair[order])) + 1
        if len(changes) >= n - 1:
            return order
        steps = np.zeros(n, np.int64)
        steps[changes] = 1
        rank[order] = np.cumsum(steps)
        length *= 2


class WaveletMatrix:
    """How often a symbol stands before a position, for arrays of symbols and positions."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        self._bits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self._ones: list[np.ndarray] = []
        for bit in self._bits:
            is_one = (sequence >> bit) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(is_one)]).astype(np.int32))
            sequence = np.concatenate([sequence[is_one == 0], sequence[is_one == 1]])

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(before), before
        for bit, ones in zip(self._bits, self._ones, strict=True):
            is_one = (symbols >> bit) & 1 == 1
            n_zeros = len(ones) - 1 - ones[-1]
            low_ones, high_ones = ones[low], ones[high]
            low = np.where(is_one, n_zeros + low_ones, low - low_ones)
            high = np.where(is_one, n_zeros + high_ones, high - high_ones)
        return high - low


class FMIndex:
    """Index of `sequence`, whose symbols lie between 1 and n_symbols - 1."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        closed = np.append(sequence, 0).astype(np.int64)
        order = suffix_order(closed)
        self._transform = closed[order - 1]
        self._matrix = WaveletMatrix(self._transform, n_symbols)
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(closed, minlength=n_symbols))])
        self._sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase; shorter phrases (rows) are filled up with -1 in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._transform), np.int64)
        for symbols in phrases.T[::-1]:
            open_rows = np.flatnonzero((symbols >= 0) & (low < high))
            chosen = symbols[open_rows]
            low[open_rows] = self._smaller[chosen] + self._matrix.rank(chosen, low[open_rows])
            high[open_rows] = self._smaller[chosen] + self._matrix.rank(chosen, high[open_rows])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Start positions in the sequence of suffixes given by their place in the sorted order."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while (walking := np.flatnonzero(self._sampled[at] < 0)).size:
            symbols = self._transform[at[walking]]
            at[walking] = self._smaller[symbols] + self._matrix.rank(symbols, at[walking])
            steps[walking] += 1
        return self._sampled[at] + steps
