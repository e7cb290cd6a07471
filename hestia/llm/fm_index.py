"""A compressed index of word sequences: FM-index over a wavelet matrix.

Rows are sorted by the next CONTEXT symbols only, which is enough to count
patterns up to that length. Bits are packed 64 to a word with a running count
for each, so a rank costs one look-up and one bit count. All searches are
carried out for many patterns at once.
"""

from __future__ import annotations

import numpy as np

CONTEXT = 16


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorting order of keys, and the place of each key among the distinct ones."""
    order = np.argsort(keys, kind="stable")
    new = np.append(False, keys[order][1:] != keys[order][:-1])[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new)
    return order, place


class FmIndex:
    """Counts and locates patterns of up to CONTEXT symbols in a row of symbols from 0 up."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        place, order, step = symbols.astype(np.int64), None, 1
        while step < CONTEXT:
            following = np.zeros(size, np.int64)
            following[:-step] = place[step:] + 1
            order, place = _ranked(place * (size + max(1, int(symbols.max(initial=0))) + 2) + following)
            step *= 2
        self.order = order
        self.starts = np.append(0, np.cumsum(np.bincount(symbols)))
        current = symbols[order - 1].astype(np.int64)
        current[order == 0] = 0
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=1)).bit_length()))):
            one = (current >> bit & 1).astype(bool)
            packed = np.zeros(size // 64 + 1, np.uint64)
            filled = np.packbits(one, bitorder="little")
            packed.view(np.uint8)[: len(filled)] = filled
            counts = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, counts, size - int(one.sum())))
            current = np.concatenate([current[~one], current[one]])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows that start with each symbol followed by what the range given starts with."""
        bounds = np.stack([np.zeros(len(low), np.int64), low, high])
        for bit, packed, counts, zeros in self.levels:
            below = (np.uint64(1) << (bounds & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[bounds >> 6] + np.bitwise_count(packed[bounds >> 6] & below)
            bounds = np.where(symbol >> bit & 1, zeros + ones, bounds - ones)
        return self.starts[symbol] + bounds[1] - bounds[0], self.starts[symbol] + bounds[2] - bounds[0]

    def matching(self, query: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of a query: for every end, how many symbols up to
        it stand in the index more than once (`longest` at most), and their rows.

        Symbol 0 separates texts and matches nothing.
        """
        size = len(query)
        length = np.zeros(size, np.int64)
        low, high = np.zeros(size, np.int64), np.full(size, len(self.order))
        live = np.flatnonzero(query)
        for step in range(longest):
            live = live[live >= step]
            live = live[query[live - step] > 0]
            first, last = self.extend(query[live - step], low[live], high[live])
            more = last - first > 1
            live = live[more]
            low[live], high[live], length[live] = first[more], last[more], step + 1
        return length, low, high
