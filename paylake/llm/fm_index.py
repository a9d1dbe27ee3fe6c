"""A compressed full-text index over numbered words, searched for many passages at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        words = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, np.uint8)), bitorder="little").view(np.uint64)
        self.words, self.zeros = words, len(bits) - int(bits.sum())
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        block, rest = place >> 6, (place & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.words[block] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletTree:
    """Counts how often a symbol occurs before a place of a sequence, with one bit a symbol on each level."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, (kinds - 1).bit_length()))):
            bit = (symbols >> shift & 1).astype(np.uint8)
            self.levels.append((shift, Bits(bit)))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        every = np.arange(kinds)
        self.start = self.descend(every, np.zeros(kinds, np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> shift & 1, bits.zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.descend(symbol, place) - self.start[symbol]


class RangeMinimum:
    """The least value in any range of an array."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while (step := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))
        self.flat = np.concatenate(self.levels)
        self.offset = np.cumsum([0, *map(len, self.levels)])[:-1]

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Over ``low <= i < high``; no range may be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        at = self.offset[level]
        return np.minimum(self.flat[at + low], self.flat[at + high - (1 << level)])


class FMIndex:
    """Index of passages, each with an owner's number.

    ``words`` holds the passages one after another, ``starts`` where each begins.
    Stretches of ``least`` words can be searched.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, least: int) -> None:
        sizes = np.diff(np.append(starts, len(words)))
        kinds, number = np.unique(words, return_inverse=True)
        # Symbol 0 ends every passage, so that no match runs on into the next.
        self.text = np.insert(number + 1, starts + sizes, 0)
        self.begin = starts + np.arange(len(starts))
        self.end, self.owners, self.window = self.begin + sizes, owners, least
        size = len(self.text)
        rank, length = self.text, 1
        # A search takes in up to twice the least stretch; suffixes are sorted by so many words.
        while length < 2 * least:
            following = np.append(rank[length:] + 1, np.zeros(min(length, size), np.int64))[:size]
            _, rank = np.unique(rank * (size + 2) + following, return_inverse=True)
            length *= 2
        suffixes = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(self.text[suffixes - 1], len(kinds) + 1)
        self.smaller = np.searchsorted(self.text[suffixes], np.arange(len(kinds) + 2))
        self.least = RangeMinimum(np.repeat(owners, sizes + 1)[suffixes])

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, first and last word (exclusive) of stretches that a smaller owner's passages hold too.

        Together the stretches of a passage cover every such window, and nothing else.
        A search runs from some word to the left as far as a smaller owner has the same
        words; all passages take a step at the same time. Where it fails, no window
        that holds the failed stretch can match, so most windows are never searched.
        """
        least = self.window
        passage = np.flatnonzero(self.end - self.begin >= least)
        # Windows from ``first`` on that end by ``last`` are still open. A search starts at ``end`` and has come to ``at``.
        first, last = self.begin[passage], self.end[passage]
        end = np.minimum(last, first + 2 * least)
        at = end.copy()
        low, high = np.zeros(len(end), np.int64), np.full(len(end), len(self.text))
        found = []
        while len(passage):
            symbol = self.text[at - 1]
            low, high = np.split(np.tile(self.smaller[symbol], 2) + self.tree.count(np.tile(symbol, 2), np.concatenate([low, high])), 2)
            longer = low < high
            longer[longer] = self.least.least(low[longer], high[longer]) < self.owners[passage[longer]]
            at = at - longer
            over = np.flatnonzero(~longer | (at == first))
            if not len(over):
                continue
            f, z, e, a = first[over], last[over], end[over], at[over]
            hit, whole, single, outer = e - a >= least, a == f, e == f + least, e == z
            begin = self.begin[passage[over]]
            found.append((passage[over][hit], (a - begin)[hit], (e - begin)[hit]))
            first[over] = np.select([hit & whole, ~hit & single], [e - least + 1, a], f)
            last[over] = np.where(hit & ~whole & outer, a + least - 1, z)
            # Go on with the next window alone, with as many as one search can take, or with those that end before the word that failed.
            f, z = first[over], last[over]
            e = np.where(hit & whole & ~single, f + least, np.where(single | hit & outer, f + 2 * least, np.maximum(a - 1, f + least)))
            end[over] = at[over] = np.minimum(e, z)
            low[over], high[over] = 0, len(self.text)
            if (closed := z - f < least).any():
                going = np.ones(len(passage), bool)
                going[over[closed]] = False
                passage, first, last, end, at, low, high = (x[going] for x in (passage, first, last, end, at, low, high))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
