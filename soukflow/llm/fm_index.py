"""An FM-index over a word sequence: wavelet-matrix ranks, backward search, sampled positions.

The sequence is a NumPy array of symbols in which zero is a separator that no
pattern contains.  Separators are all different from each other, so suffixes
need comparing only up to the next one.  All queries are arrays: thousands of
patterns take each step together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling over the groups still tied."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    starts = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)])
    lengths = np.diff(np.r_[starts, size])
    rank = np.empty(size + 1, np.uint64)
    rank[order] = np.repeat(starts, lengths)
    rank[size] = 0
    tied = np.flatnonzero(np.repeat(lengths > 1, lengths))
    step = 1
    while len(tied):
        at = order[tied]
        key = (rank[at] << np.uint64(32)) | rank[np.minimum(at + step, size)]
        by_key = np.argsort(key)
        order[tied], key = at[by_key], key[by_key]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        lengths = np.diff(np.r_[starts, len(tied)])
        rank[order[tied]] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        step *= 2
    return order


class WaveletMatrix:
    """Counts of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max()).bit_length())
        self.zeros_before, self.zeros = [], []
        for level in reversed(range(self.levels)):
            is_zero = (symbols >> level) & 1 == 0
            before = np.zeros(len(symbols) + 1, np.uint32)
            np.cumsum(is_zero, out=before[1:])
            self.zeros_before.append(before)
            self.zeros.append(int(before[-1]))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        first, last = np.zeros(len(symbol), np.int64), position.astype(np.int64)
        for i, level in enumerate(reversed(range(self.levels))):
            before, is_one = self.zeros_before[i], (symbol >> level) & 1 == 1
            first_zeros, last_zeros = before[first].astype(np.int64), before[last].astype(np.int64)
            first = np.where(is_one, self.zeros[i] + first - first_zeros, first_zeros)
            last = np.where(is_one, self.zeros[i] + last - last_zeros, last_zeros)
        return last - first


class FMIndex:
    """Finds every place of many patterns in one sequence of symbols."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(symbols)
        before = symbols[order - 1]
        before[order == 0] = 0
        self.before = before
        self.ranks = WaveletMatrix(before)
        counts = np.bincount(symbols)
        self.smaller = np.r_[0, np.cumsum(counts)]
        # a walk back may not cross a separator, so the places behind one are sampled too
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.sample_of = sampled, np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols (none zero): the range of sorted suffixes that start with it."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        live = np.flatnonzero((patterns < len(self.smaller) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), live)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[live, column]
            base = self.smaller[symbol]
            low[live] = base + self.ranks.rank(symbol, low[live])
            high[live] = base + self.ranks.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given rows of the sorted suffixes."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[self.sample_of[rows]] + steps

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern row, position)`` of every occurrence of every pattern."""
        low, high = self.ranges(patterns)
        counts = high - low
        which = np.repeat(np.arange(len(patterns)), counts)
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.locate(low[which] + within)
