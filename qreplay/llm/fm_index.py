"""An FM-index over a sequence of word numbers, built and searched with numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    step, keys = 0, symbols.astype(np.int64)
    while True:
        in_order = keys[order]
        rank[order] = np.concatenate(([0], np.cumsum(in_order[1:] != in_order[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step = max(1, 2 * step)
        follower = np.zeros(n, np.int64)
        follower[: max(0, n - step)] = rank[step:] + 1
        keys = rank * (n + 1) + follower
        order = np.argsort(keys)


class FMIndex:
    """Counts and locates phrases in ``symbols``.

    Symbol 0 separates stretches of text and never occurs in a phrase.  The
    Burrows-Wheeler transform is kept as a wavelet matrix, one level for each
    bit of a symbol, whose prefix counts answer rank queries.  Text positions
    are kept for every ``sample_every``-th position and for each stretch's
    first word; others are found by walking back to one of those.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sample_every: int = 8):
        symbols = np.asarray(symbols, np.int64)
        # Separators differ from each other, so no two suffixes tie across one.
        breaks = np.flatnonzero(symbols == 0)
        distinct = symbols + len(breaks)
        distinct[breaks] = np.arange(len(breaks))
        order = suffix_order(distinct)
        before = symbols[order - 1]
        self.size = len(symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        level = before
        self.bits = max(1, int(alphabet - 1).bit_length())
        for bit in reversed(range(self.bits)):
            ones = (level >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(ones))).astype(np.int32))
            self.zeros.append(int(len(ones) - self.ones[-1][-1]))
            level = np.concatenate((level[ones == 0], level[ones == 1]))
        self.sampled = np.where((order % sample_every == 0) | (before == 0) | (order == 0), order, -1)
        self.start = self._descend(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            is_one = (symbol >> (self.bits - 1 - depth)) & 1
            row = np.where(is_one == 1, zeros + ones[row], row - ones[row])
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the transform before ``row``."""
        return self._descend(symbol, row) - self.start[symbol]

    def previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one position earlier."""
        symbol, at = np.zeros_like(row), row
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            is_one = ones[at + 1] - ones[at]
            symbol = symbol * 2 + is_one
            at = np.where(is_one == 1, zeros + ones[at], at - ones[at])
        return self.first[symbol] + at - self.start[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search.  ``phrases`` has a phrase in each row, padded with
        0 on the left.  Returns the range of index rows of each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbol = phrases[active, column].astype(np.int64)
            low[active], high[active] = (self.first[symbol] + self.rank(symbol, x[active]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows."""
        found, steps = np.full(len(rows), -1, np.int64), 0
        waiting, at = np.arange(len(rows)), rows
        while len(waiting):
            position = self.sampled[at]
            done = position >= 0
            found[waiting[done]] = position[done] + steps
            waiting, at, steps = waiting[~done], self.previous(at[~done]), steps + 1
        return found
