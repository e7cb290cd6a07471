"""Byte-pair encoding with a SentencePiece vocabulary, many words at a time.

Pieces never span a space that follows a letter, so a text is cut into units
(spaces and the characters after them) and each distinct unit of a slice is
encoded once. All units lie in one flat array of symbols. A round finds the
best-ranked adjacent pair of every unit by a segmented minimum, merges it
where it stands leftmost, and compacts the array; units without a pair left
drop out. Encoded texts are little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hestia.llm.words import _powers, mix, sliced, text_bytes

SPACE = 0x2581
NONE = np.int64(2**62)
CHARACTER = 1 << 24
LONGEST = 256
REMEMBERED = 1 << 21
SLICE_BYTES = 1 << 20
_POWER = _powers(0x9E3779B97F4A7C15 | 3, 1 << 16)


class Vocabulary:
    """Pieces of a model and the table of pairs that merge into them."""

    def __init__(self, model: bytes):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = read.get_piece_size()
        self.begin, self.end = read.bos_id(), read.eos_id()
        pieces = [read.id_to_piece(i) for i in range(count)]
        special = [read.is_control(i) or read.is_unknown(i) for i in range(count)]
        as_byte = [read.is_byte(i) for i in range(count)]
        self.bytes = np.array([i for i in range(count) if as_byte[i]], np.int64)
        self.surface = pa.array([
            bytes([int(p[3:5], 16)]) if b else " ⁇ ".encode() if read.is_unknown(i)
            else b"" if s else p.replace(chr(SPACE), " ").encode()
            for i, (p, s, b) in enumerate(zip(pieces, special, as_byte))], pa.large_binary())
        known = {p: i for i, p in enumerate(pieces) if not special[i] and not as_byte[i]}
        scores = {s: r for r, s in enumerate(sorted({read.get_score(i) for i in known.values()}, reverse=True))}
        self.character = {ord(p): i for p, i in known.items() if len(p) == 1}

        def symbol(text: str) -> int | None:
            return known.get(text, CHARACTER + ord(text) if len(text) == 1 else None)

        pairs = {}
        for piece, i in known.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (scores[read.get_score(i)], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.rank = np.array([pairs[k][0] for k in self.keys.tolist()] + [NONE], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [-1], np.int64)
        # A piece that can go on to a pair as good as its own must be merged one at a time.
        onward = np.full(count, NONE)
        for side in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            held = side < CHARACTER
            np.minimum.at(onward, side[held], self.rank[:-1][held])
        own = np.full(count, -1, np.int64)
        own[self.merged[:-1]] = self.rank[:-1]
        self.together = np.append(onward > own, False)
        self.first_symbol = np.arange(CHARACTER, CHARACTER + 0x110000)
        for code, i in self.character.items():
            self.first_symbol[code] = i
        self.forget()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the table; its last entry for those that don't merge."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == key, at, len(self.keys))

    def merge_one(self, symbols: list[int]) -> list[int]:
        """The same merges for one very long unit, from a heap of its pairs."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                found = self.pairs.get(symbols[i] << 32 | symbols[after[i]])
                if found:
                    heapq.heappush(heap, (found[0], i, symbols[i], symbols[after[i]], found[1]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and sizes of the units after all merges, in the order given."""
        unit = np.repeat(np.arange(len(sizes)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for u in np.flatnonzero(sizes > LONGEST):
            start = int(sizes[:u].sum())
            found = np.array(self.merge_one(symbols[start : start + sizes[u]].tolist()), np.int64)
            done.append((found, np.full(len(found), u)))
        keep = (sizes <= LONGEST)[unit]
        symbols, unit = symbols[keep], unit[keep]
        pair = np.full(len(symbols), len(self.keys))
        inner = np.flatnonzero(unit[1:] == unit[:-1])
        pair[inner] = self.look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            rank = self.rank[pair]
            heads = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            length = np.diff(np.append(heads, len(unit)))
            best = np.minimum.reduceat(rank, heads)
            live = np.repeat(best < NONE, length)
            if not live.all():
                done.append((symbols[~live], unit[~live]))
                symbols, unit, pair, rank = (x[live] for x in (symbols, unit, pair, rank))
                best, length = best[best < NONE], length[best < NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            first = np.append(True, unit[at[1:]] != unit[at[:-1]])
            joined = np.append(False, (at[1:] == at[:-1] + 1) & ~first[1:])
            run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
            at = at[first | (self.together[self.merged[pair[at]]] & ((np.arange(len(at)) - run) % 2 == 0))]
            symbols[at] = self.merged[pair[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            symbols, unit, pair = symbols[stay], unit[stay], pair[stay]
            at = place[at]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            pair[changed] = len(self.keys)
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[unit[changed] == unit[changed + 1]]
            pair[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
        symbols, unit = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(unit, kind="stable")
        return symbols[order], np.bincount(unit, minlength=len(sizes))

    def spell(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids for symbols: characters without a piece become their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= CHARACTER)
        if not len(odd):
            return symbols, sizes
        coded = [chr(c).encode() for c in (symbols[odd] - CHARACTER).tolist()]
        width = np.ones(len(symbols), np.int64)
        width[odd] = [len(c) for c in coded]
        out = np.repeat(symbols, width)
        out[np.repeat(symbols >= CHARACTER, width)] = self.bytes[np.frombuffer(b"".join(coded), np.uint8)]
        ends = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(sizes))]
        return out, np.diff(ends)

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.seen = (none.astype(np.uint64), none, none, none)

    def remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of units for later slices: sorted keys, begins, lengths, ids."""
        seen, begins, sizes, held = self.seen
        keys = np.concatenate([seen, keys])
        order = np.argsort(keys, kind="stable")
        begins = np.concatenate([begins, len(held) + np.cumsum(lengths) - lengths])
        self.seen = (keys[order], begins[order], np.concatenate([sizes, lengths])[order], np.concatenate([held, ids]))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offsets of each text."""
        data, offsets = text_bytes(column)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        filled = np.flatnonzero(np.diff(at))
        codes = np.insert(np.where(codes == 0x20, SPACE, codes), at[filled], SPACE)
        at = at + np.append(0, np.cumsum(np.diff(at) > 0))
        space = codes == SPACE
        starts = space & ~np.append(False, space[:-1])
        starts[at[filled]] = True
        starts = np.flatnonzero(starts)
        sizes = np.diff(np.append(starts, len(codes)))
        inside = np.arange(len(codes)) - np.repeat(starts, sizes)
        power = _POWER[inside % len(_POWER)] + (inside // len(_POWER)).astype(np.uint64)
        spread = mix(codes.astype(np.uint64) + np.uint64(1)) * power
        total = np.add.reduceat(spread, starts) if len(starts) else np.zeros(0, np.uint64)
        keys = mix(total) ^ sizes.astype(np.uint64)
        shown, which = _distinct(keys)
        new = shown[~np.isin(keys[shown], self.seen[0], assume_unique=True)]
        picked = _ranges(starts[new], sizes[new])
        ids, lengths = self.spell(*self.merge(self.first_symbol[codes[picked]], sizes[new]))
        self.remember(keys[new], ids, lengths)
        seen, begins, lengths, ids = self.seen
        unit = np.searchsorted(seen, keys[shown])[which]
        begins, lengths = begins[unit], lengths[unit]
        flat = ids[_ranges(begins, lengths)]
        ends = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, at)]
        if 3 * len(seen) + len(ids) > REMEMBERED:
            self.forget()
        marks = np.column_stack([ends[:-1], ends[1:]]).ravel()
        flat = np.insert(flat, marks, np.tile([self.begin, self.end], len(at) - 1))
        return flat.astype("<u4"), ends + 2 * np.arange(len(at))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each key stands, and which of these every key equals."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


@lru_cache(2)
def _vocabulary(digest: str, model: "_Model") -> Vocabulary:
    return Vocabulary(model.data)


class _Model:
    """A model's bytes, equal to any other copy of them as a cache key."""

    def __init__(self, data: bytes):
        self.data, self.digest = data, hashlib.sha256(data).hexdigest()

    def __hash__(self):
        return hash(self.digest)

    def __eq__(self, other):
        return self.digest == other.digest

    @property
    def vocabulary(self) -> Vocabulary:
        return _vocabulary(self.digest, self)


def read_model(path: str) -> _Model:
    """A SentencePiece BPE model file with byte fallback and no text normalisation."""
    with open(path, "rb") as file:
        return _Model(file.read())


def _spelt(ids: np.ndarray, model: _Model) -> str:
    """The text that ids spell, without the space put before the first piece."""
    spelt = model.vocabulary.surface.take(pa.array(ids))
    start, end = np.frombuffer(spelt.buffers()[1], np.int64)[[0, len(ids)]] if len(ids) else (0, 0)
    found = spelt.buffers()[2].slice(start, end - start).to_pybytes() if end > start else b""
    return found.removeprefix(b" ").decode(errors="replace")


def encode_texts(texts: DataFrame, model: _Model, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add `ids` (binary, little-endian unsigned 32-bit) and `n_tokens` to every row.

    Ids equal those of the SentencePiece library with begin and end ids. A
    null or empty text gives just these two. `decoded` names a column for the text
    that the ids spell, as `decode_ids` gives it; it may be the text column itself.
    Other columns stay as they are, except that former `ids` and `n_tokens` are
    replaced. An empty table stays empty. Texts are encoded in slices of about a
    megabyte; a longer text is a slice of its own.
    """
    texts = texts.drop("ids", "n_tokens", *([decoded] if decoded not in (None, text) else []))
    kept = [f for f in texts.schema.fields if f.name != decoded]
    added = [T.StructField(decoded, T.StringType())] if decoded else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text, SLICE_BYTES):
                ids, offsets = model.vocabulary.encode(part.column(text))
                packed = pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(offsets.astype(np.int64) * 4), pa.py_buffer(ids)]).cast(pa.binary())
                again = [pa.array([_spelt(ids[a:b], model) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *again, packed],
                                                 names=[f.name for f in (*kept, *added)] + ["ids"])

    schema = T.StructType([*kept, *added, T.StructField("ids", T.BinaryType())])
    return texts.mapInArrow(run, schema).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_ids(encoded: DataFrame, model: _Model, to: str = "decoded") -> DataFrame:
    """Add the text that each row's `ids` spell, as column `to`.

    Begin and end ids spell nothing and the space put before the first piece
    is taken away. Bytes that are no UTF-8 become U+FFFD. Null ids give an
    empty text. An empty table stays empty.
    """
    encoded = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "ids", SLICE_BYTES):
                texts = [_spelt(np.frombuffer(row.as_buffer() or b"", "<u4") if row.is_valid else np.zeros(0, "<u4"), model)
                         for row in part.column("ids")]
                yield part.append_column(to, pa.array(texts, pa.string()))

    schema = T.StructType([*encoded.schema.fields, T.StructField(to, T.StringType())])
    return encoded.mapInArrow(run, schema)
