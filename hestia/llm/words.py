"""Word boundaries and 64-bit word hashes of whole Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions work on the UTF-8 bytes
of many texts at once; their memory follows the bytes given, so callers
feed them slices from `sliced`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
CHUNK = 1 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_BASE = int(_random.integers(0, 2**62)) * 4 + 3
_STEP = int(_random.integers(0, 2**62)) * 4 + 3
_MASK = 2**64 - 1


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE, CHUNK + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_utf8()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of the batch whose texts hold about `limit` bytes (one text at least)."""
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths.astype(np.int64) + 64)
    row = 0
    while row < len(total):
        before = total[row - 1] if row else 0
        after = max(row + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(row, after - row)
        row = after


@dataclass
class Words:
    """Words of some texts: byte ranges, and `first[d]:first[d + 1]` are those of text d."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word; `data` may hold changed bytes in the same places."""
        data = self.data if data is None else data
        bounds = np.column_stack([self.starts, self.ends]).ravel()
        sums = np.empty(len(bounds), np.uint64)
        carry, scale, done = np.uint64(0), 1, 0
        for at in range(0, len(data) + 1, CHUNK):
            piece = data[at : at + CHUNK]
            running = np.empty(len(piece) + 1, np.uint64)
            running[0] = 0
            np.cumsum(_BYTE[piece] * _POWER[: len(piece)], out=running[1:])
            running = running * np.uint64(scale) + carry
            upto = int(np.searchsorted(bounds, at + CHUNK, "left"))
            sums[done:upto] = running[bounds[done:upto] - at]
            carry, done = running[-1], upto
            scale = scale * int(_POWER[CHUNK]) & _MASK
        blocks = _powers(int(_INVERSE[CHUNK]), len(data) // CHUNK + 2)
        return mix((sums[1::2] - sums[::2]) * _INVERSE[self.starts % CHUNK] * blocks[self.starts // CHUNK])


def words_of(column: pa.Array, separator: np.ndarray = SEPARATOR) -> Words:
    """The words of every text of the column; a null text has none.

    `separator` tells of each of the 256 bytes whether it parts words.
    """
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive words, whichever texts they are of."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + hashes[k : k + count]
    return mix(total)
