"""A compressed full-text index of symbol sequences that finds many phrases at once.

The index keeps, for each suffix of the text in sorted order, the symbol before
it, as a wavelet matrix: one bit vector for each binary digit of the symbols,
with counts that tell the number of ones before any place. A phrase is searched
from its last symbol to its first; each step narrows the range of suffixes that
start with what has been read. Positions are kept for some suffixes only, the
others are found by walking back to the next kept one.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # every so many positions of the text are kept


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text`` in order. Zeros end a sequence; each differs from all others, by position.

    Suffixes are sorted by their first symbol, then by twice as many symbols each
    time, but only those that still equal another.
    """
    ends = text == 0
    first = text.astype(np.int64) + np.count_nonzero(ends)
    first[ends] = np.arange(np.count_nonzero(ends))
    order = np.argsort(first, kind="stable")
    rank = np.empty(len(text), dtype=np.int64)
    group = np.maximum.accumulate(np.where(np.diff(first[order], prepend=-1) != 0, np.arange(len(text)), 0))
    rank[order] = group
    places, reach = np.arange(len(text)), 1
    while True:
        size = np.bincount(group, minlength=0)[group] if len(group) else group
        open_ = size > 1
        places, group = places[open_], group[open_]
        if not len(places):
            return order
        tied = order[places]
        following = rank[tied + reach]  # a tied suffix has no end so far, so this is inside the text
        turn = np.lexsort((following, group))
        tied, following = tied[turn], following[turn]
        order[places] = tied
        new = (np.diff(group, prepend=-1) != 0) | (np.diff(following, prepend=-1) != 0)
        group = np.maximum.accumulate(np.where(new, places, 0))
        rank[tied] = group
        reach *= 2


class PhraseIndex:
    """Index of ``text``, symbols from 1 to ``largest`` in sequences that each end with a 0."""

    def __init__(self, text: np.ndarray, largest: int) -> None:
        order = sorted_suffixes(text)
        before = text[order - 1]  # the text ends with 0, which also stands before its start
        self.ones: list[tuple[np.ndarray, np.ndarray]] = []
        self.zeros: list[int] = []
        self.levels = range(int(largest).bit_length() - 1, -1, -1)
        for level in self.levels:
            bits = (before >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            self.ones.append((packed, np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])))
            self.zeros.append(len(bits) - int(np.count_nonzero(bits)))
            before = np.concatenate([before[~bits], before[bits]])
        counts = np.bincount(text, minlength=largest + 1)
        starts = np.cumsum(counts) - counts
        symbols = np.arange(largest + 1)
        self.base = starts - self._down(symbols, np.zeros(largest + 1, dtype=np.int64))
        kept = (order % SAMPLED == 0) | (text[order - 1] == 0)
        self.kept_rows, self.kept_places = np.flatnonzero(kept), order[kept]

    def _ones_before(self, level: int, rows: np.ndarray) -> np.ndarray:
        packed, counts = self.ones[level]
        word, bit = rows >> 6, (rows & 63).astype(np.uint64)
        return counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _down(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Follow each symbol's digits through all levels, from a row of the first to a row of the last."""
        for i, level in enumerate(self.levels):
            ones = self._ones_before(i, rows)
            rows = np.where(symbols >> level & 1, self.zeros[i] + ones, rows - ones)
        return rows

    def _back(self, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one symbol earlier, for each row."""
        symbols = np.zeros(len(rows), dtype=np.int64)
        for i, level in enumerate(self.levels):
            bit = (self.ones[i][0][rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones_before(i, rows)
            rows = np.where(bit, self.zeros[i] + ones, rows - ones)
            symbols |= bit.astype(np.int64) << level
        return self.base[symbols] + rows

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place in the text) of every occurrence of ``phrases``, one a row, all of the same length."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.zeros[0] + int(self.ones[0][1][-1]))
        for symbols in phrases.T[::-1]:
            symbols = symbols[alive]
            low, high = self.base[symbols] + self._down(symbols, low), self.base[symbols] + self._down(symbols, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        times = high - low
        which = np.repeat(alive, times)
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(which))
        return which, self._places(rows)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        places, open_, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.kept_rows, rows), len(self.kept_rows) - 1)
            kept = self.kept_rows[at] == rows
            places[open_[kept]] = self.kept_places[at[kept]] + steps
            open_, steps = open_[~kept], steps + 1
            rows = self._back(rows[~kept])
        return places
