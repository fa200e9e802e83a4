"""A compressed full-text index over word numbers: the Burrows-Wheeler transform of a text in a
wavelet tree of packed bits. Searches run for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRows:
    """Bits with a running count for every 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each place."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low).astype(np.int64)


class FMIndex:
    """Index of ``text``, an array of numbers from 0; ``order`` is its suffix array."""

    def __init__(self, text: np.ndarray):
        self.order, self.equal = _suffixes(text)
        last = text[self.order - 1]
        self.levels: list[tuple[BitRows, int]] = []
        symbols = np.arange(int(text.max()) + 1)
        self.first = np.zeros(len(symbols), np.int64)
        for level in reversed(range(max(int(text.max()).bit_length(), 1))):
            bit = (last >> level & 1).astype(bool)
            rows = BitRows(bit)
            zeros = int(len(bit) - bit.sum())
            self.levels.append((rows, zeros))
            ones = rows.ones(self.first)
            self.first = np.where(symbols >> level & 1, zeros + ones, self.first - ones)
            last = np.concatenate([last[~bit], last[bit]])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(symbols)))])[:-1]

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Backward search: move a border of each range of suffixes to those with ``symbol`` in front."""
        place = at
        for number, (rows, zeros) in enumerate(self.levels):
            ones = rows.ones(place)
            place = np.where(symbol >> (len(self.levels) - 1 - number) & 1, zeros + ones, place - ones)
        return self.smaller[symbol] + place - self.first[symbol]

    def groups(self, length: int) -> np.ndarray:
        """For each row of the suffix array, the first row whose suffix shares its first ``length`` numbers."""
        # Sorting ends early once all suffixes differ, and the last ranks then tell them apart.
        size = min(1 << (length.bit_length() - 1), max(self.equal))
        ranks, shift = self.equal[size], length - size
        later = np.append(ranks, np.full(shift, -1))[shift:]
        first, second = ranks[self.order], later[self.order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _suffixes(text: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Suffix array by doubling, and the ranks of all prefixes of each length that was sorted."""
    ranks, size, equal = text.astype(np.int64), 1, {}
    while True:
        equal[size] = ranks
        after = np.zeros_like(ranks)
        after[:-size] = ranks[size:] + 1
        key = ranks * (int(ranks.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(text), np.int64)
        new[order[1:]] = np.diff(key[order]) != 0
        new[order] = np.cumsum(new[order])
        ranks, size = new, size * 2
        if ranks[order[-1]] == len(text) - 1 or size >= len(text):
            equal[size] = ranks
            return order, equal
