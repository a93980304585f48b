"""A compressed full-text index over words: the Burrows-Wheeler transform in a wavelet tree, searched backwards."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit sequence with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little").view(np.uint64)
        self.words = packed
        self.before = np.append(0, np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)).astype(np.uint32)
        self.zeros = int(len(bits) - bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """A symbol sequence, level by level of its symbols' bits, each level ordered by the bits above."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.shifts = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append(BitRank(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before its ``place``."""
        start = np.zeros_like(place)
        for shift, level in zip(self.shifts, self.levels):
            one = (symbol >> shift & 1).astype(bool)
            before, first = level.ones(place), level.ones(start)
            place = np.where(one, level.zeros + before, place - before)
            start = np.where(one, level.zeros + first, start - first)
        return place - start


class FullTextIndex:
    """Finds all places of word sequences of up to 32 words in ``symbols`` (numbers from 0 below ``alphabet``)."""

    DEPTH = 32

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.places = self._sorted_suffixes(symbols.astype(np.int64))
        self.tree = WaveletTree(symbols[self.places - 1].astype(np.int64), alphabet)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=alphabet)))

    def _sorted_suffixes(self, symbols: np.ndarray) -> np.ndarray:
        """Rotations of the text in the order of their first 32 words, by doubling the depth."""
        rank, depth = symbols, 1
        while True:
            key = rank << 32 | np.roll(rank, -depth)
            order = np.argsort(key, kind="stable")
            depth *= 2
            if depth >= self.DEPTH:
                return order
            key = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the range of ``places`` where it stands, found from its last word on."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.places), np.int64)
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, k].astype(np.int64)
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
        return low, high

    def first_places(self, patterns: np.ndarray) -> np.ndarray:
        """The first place in the text of each pattern, which must occur; all have the same length."""
        low, high = self.search(patterns)
        start, row = np.unique(low, return_inverse=True)
        end = np.zeros(len(start), np.int64)
        end[row] = high
        cuts = np.stack([start, end], axis=1).ravel()
        padded = np.append(self.places, len(self.places))
        return np.minimum.reduceat(padded, cuts)[::2][row] if len(cuts) else low
