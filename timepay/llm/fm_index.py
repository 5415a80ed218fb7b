"""FM-index over sequences of integers: a wavelet matrix of the Burrows-Wheeler transform.

The transform is stored bit by bit in packed words with a running count for each,
so a rank costs one lookup and one population count a level. All searches run at
once, one symbol further to the left in each step.
"""

from __future__ import annotations

import numpy as np

PROBE = 3  # symbols searched alone where a search stopped
# Masks of the bits below each of the 64 positions of a word.
BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class Ranks:
    """Number of ones before a position of a bit array, stored packed."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & BELOW[at & 63])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank << 32
        key[:-step] |= rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.r_[False, ordered[1:] != ordered[:-1]]
        rank[order] = np.cumsum(fresh)
        if fresh[1:].all() or step * 2 >= len(text):
            return order
        step *= 2


class FMIndex:
    """Index of several sequences. Each belongs to an owner, a number from 0."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray):
        # Every sequence ends in a symbol of its own, so no match runs into the next one.
        count = len(sequences)
        sizes = np.array([len(s) for s in sequences])
        self.symbols, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        text = np.empty(sizes.sum() + count, np.int64)
        text[ends] = np.arange(count)
        inner = np.ones(len(text), bool)
        inner[ends] = False
        text[inner] = codes + count
        self.text, self.starts, self.sizes = text, ends - sizes, sizes
        order = suffix_array(text)
        self.less = np.searchsorted(text[order], np.arange(text.max() + 2))
        self.lowest = self._minima(np.repeat(owners, sizes + 1)[order])
        level, self.levels = text[order - 1], []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (level >> bit & 1).astype(bool)
            self.levels.append((bit, Ranks(ones), int(len(ones) - ones.sum())))
            level = np.concatenate([level[~ones], level[ones]])
        every = np.arange(int(text.max()) + 1)
        self.bottom = self._rank_raw(every, np.zeros_like(every))  # where each symbol's copies begin

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Minimum of each stretch of 1, 2, 4, ... values."""
        table = [values.astype(np.int32)]
        while 2 << len(table) - 1 <= len(values):
            last, half = table[-1], 1 << len(table) - 1
            table.append(np.minimum(last[:-half], last[half:]))
        return table

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner among the suffixes ``low`` to ``high`` (exclusive, not empty)."""
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int32)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return found

    def _rank_raw(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            count = ones(at)
            at = np.where(symbol >> bit & 1, zeros + count, at - count)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Suffix ranges of ``symbol`` followed by what the ranges ``low`` to ``high`` start with."""
        both = self._rank_raw(np.r_[symbol, symbol], np.r_[low, high])
        begin = self.less[symbol] - self.bottom[symbol]
        return begin + both[:len(low)], begin + both[len(low):]

    def earlier_matches(self, owners: np.ndarray, least: int, queries: np.ndarray | None = None):
        """Stretches of at least ``least`` symbols that also occur in a sequence of a smaller owner.

        ``queries`` are the sequences to search for, by default all.

        Yields arrays (sequence, start, end). A search starts at a stretch's right end and
        goes left as long as a smaller owner has it. It then starts again at the last end
        that could belong to a match not yet reported. Where a search stops short, the few
        symbols around the stop are searched alone: if no smaller owner has them either, no
        match holds them, and all ends to their right are passed over at once.
        """
        row = np.arange(len(self.sizes)) if queries is None else queries
        row = row[self.sizes[row] >= least]
        end = self.sizes[row].copy()
        at, low, high = end.copy(), np.zeros(len(row), np.int64), np.full(len(row), len(self.text))
        # During such a probe: where it has to get to, and the end to go on from if it does.
        floor, resume = np.zeros(len(row), np.int64), np.full(len(row), -1)
        while len(row):
            probing = resume >= 0
            going = at > floor
            symbol = self.text[self.starts[row] + np.maximum(at, 1) - 1]
            lower, upper = self.less[symbol], self.less[symbol + 1]
            begun = np.flatnonzero((at < end) & going)
            lower[begun], upper[begun] = self.extend(symbol[begun], low[begun], high[begun])
            fits = going & (upper > lower)
            fits[fits] = self.first_owner(lower[fits], upper[fits]) < owners[row[fits]]
            at = at - fits
            stopped = ~fits
            done = stopped & ~probing & (end - at >= least)
            if done.any():
                yield row[done], at[done], end[done]
            finished = done & (at == 0)
            short = stopped & ~probing & ~done
            probe_end = np.minimum(at - 1 + PROBE, end - 1)
            following = np.where(done, at + least - 1, np.where(probing & ~going, resume, end - 1))
            following = np.where(short, probe_end, following)
            resume = np.where(short, end - 1, np.where(stopped, -1, resume))
            floor = np.where(short, at - 1, np.where(stopped, 0, floor))
            low, high = np.where(fits, lower, 0), np.where(fits, upper, len(self.text))
            end = np.where(stopped, following, end)
            at = np.where(stopped, end, at)
            alive = (np.maximum(end, resume) >= least) & ~finished
            if not alive.all():
                row, end, at, low, high, floor, resume = (
                    x[alive] for x in (row, end, at, low, high, floor, resume))
