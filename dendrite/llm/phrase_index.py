"""An FM-index over sequences of word numbers, searched for many phrases at once.

The index holds the last column of the sorted suffixes in a wavelet matrix.
Every search step and every step of a walk is a rank query, done for all
phrases or occurrences together as array operations.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. Zeros end a sequence:
    each compares by its position, so no comparison runs past one."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()).astype(np.int64)
    step = 1
    while True:
        keys = rank * (int(rank.max()) + 1)
        keys[:n - step] += rank[step:]
        order = np.argsort(keys, kind="stable")
        held = keys[order]
        fresh = np.concatenate([[0], np.cumsum(held[1:] != held[:-1])])
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        # ranks now compare 2 * step symbols; a suffix that meets a zero
        # earlier is already alone in its rank
        step *= 2


class PhraseIndex:
    """FM-index of an array of symbols >= 1 in which a 0 closes each sequence."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # position 0 follows the closing zero
        self.bits = max(1, int(symbols.max()).bit_length())
        counts = np.bincount(symbols, minlength=(1 << self.bits) + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.ones, self.zeros = [], []
        level = self.last
        for bit in reversed(range(self.bits)):
            ones = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.zeros.append(n - int(self.ones[-1][-1]))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        # suffix positions are kept for every eighth place and where a sequence
        # starts, so a walk never leaves its sequence
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column before each end."""
        start = np.zeros_like(end)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of phrases of one length (rows of symbols): bounds of
        the sorted suffixes that start with each phrase, equal if none does."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            known = symbol < (1 << self.bits)
            symbol = np.where(known, symbol, 0)
            base = self.before[symbol]
            low[alive] = base + self.rank(symbol, low[alive])
            high[alive] = np.where(known, base + self.rank(symbol, high[alive]), low[alive])
            alive = alive[high[alive] > low[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in the given bounds: which phrase, and its position,
        found by walking back to a sampled suffix."""
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        walked = np.zeros(len(at), np.int64)
        moving = np.flatnonzero(~self.sampled[at])
        while len(moving):
            symbol = self.last[at[moving]]
            at[moving] = self.before[symbol] + self.rank(symbol, at[moving])
            walked[moving] += 1
            moving = moving[~self.sampled[at[moving]]]
        return phrase, self.samples[self.sample_rank[at]] + walked
