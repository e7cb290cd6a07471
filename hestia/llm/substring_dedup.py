"""Removing passages that an earlier document already holds.

A passage repeats if a window of `window` words also starts in a document
with a smaller id. Equal windows share their anchor, the word run with the
lowest hash in them. Anchors that stand in one document only are set aside.
Around the others the texts are cut into segments, and equal segments are kept
once with the smallest id that holds them. Around an anchor that very many
texts hold, segments are cut into single windows, so that equal windows still
meet and the others spread over all shards. Each shard of segments gets an
FM-index, through which its segments are streamed: matching statistics tell
which windows stand there elsewhere, and their rows who holds them first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.llm.fm_index import CONTEXT, FmIndex
from hestia.llm.words import Words, mix, runs_of, sliced, words_of
from hestia.sources.storage import stored

ANCHOR_WORDS = 6
SHARD_TEXT = 16 << 20
OFTEN = 1000
LAST = 2**63 - 1


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start that lie in one text, and the anchor of each."""
    runs = runs_of(hashes, ANCHOR_WORDS)
    lowest, span, want = runs, 1, window - ANCHOR_WORDS + 1
    while span < want:
        step = min(span, want - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0], span + step
    whole = np.flatnonzero(words.text[: len(lowest)] == words.text[window - 1 : window - 1 + len(lowest)])
    return whole, lowest[whole]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in sliced(batch, "text"):
            yield part, words_of(part.column("text"))


def remove_repeats(texts: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Each text without the words of windows that start in a document with a smaller id.

    Returns the id, n_words, n_removed and `kept`, the remaining words joined by
    single spaces. All windows are judged on the input. A null text has no
    words; a null id counts as larger than all others. Rows with the same id are
    one document when others are compared with it, and never repeat each other.
    An empty table gives no rows; other columns are ignored, whatever their names.
    A task holds one whole text at a time at least.
    """
    if window > CONTEXT:
        raise ValueError(f"a window has at most {CONTEXT} words")
    # Rows are told apart by `owner`, so that those with the same id, or without one, don't meet each other's texts.
    documents = texts.select(F.xxhash64(id, text).alias("owner"), F.coalesce(F.col(id), F.lit(LAST)).alias("document"), F.col(text).alias("text"))

    def list_anchors(batches):
        for part, words in _rows(batches):
            start, anchor = _anchors(words, words.hashes(), window)
            owner = words.text[start]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)]
            yield pa.RecordBatch.from_arrays(
                [part.column("owner").take(pa.array(owner[new])), pa.array(anchor[new].view(np.int64))], names=["owner", "anchor"])

    # Dealt out by anchor once, for the count and for the join with it.
    anchors = documents.select("owner", "text").mapInArrow(list_anchors, "owner long, anchor long").repartition("anchor")
    shared = (anchors.groupBy(F.col("anchor").alias("found")).agg(F.min("owner").alias("a"), F.max("owner").alias("b"), F.count("*").alias("times"))
              .where("a < b").select("found", (F.col("times") > OFTEN).alias("very_often")))
    shared = stored(anchors.join(shared, F.col("anchor") == F.col("found")).groupBy(F.col("owner").alias("of")).agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("very_often"), F.col("anchor"))).alias("often")), "substring_dedup")

    def list_segments(batches):
        for part, words in _rows(batches):
            hashes = words.hashes()
            start, anchor = _anchors(words, hashes, window)
            owner = words.text[start]
            head = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)])
            salt = mix(np.arange(1, part.num_rows + 1, dtype=np.uint64))

            def listed(name: str) -> np.ndarray:
                column = part.column(name)
                wanted = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                return np.isin(anchor[head] ^ salt[owner[head]], wanted ^ np.repeat(salt, column.value_lengths().to_numpy(zero_copy_only=False)))

            held, often = listed("shared"), listed("often")
            count, often = np.diff(np.append(head, len(anchor)))[held], often[held]
            parts = np.where(often, count, 1)
            head = np.repeat(head[held], parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            count, often = np.repeat(np.where(often, 1, count), parts), np.repeat(often, parts)
            dealt_by = anchor[head]
            if often.any():
                dealt_by[often] ^= runs_of(hashes, window)[start[head[often]]]
            first, size = start[head], count + window - 1
            ends = np.append(0, np.cumsum(size))
            symbols = hashes[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)].astype("<u4")
            cells = pa.Array.from_buffers(pa.large_binary(), len(head), [None, pa.py_buffer(ends * 4), pa.py_buffer(symbols)]).cast(pa.binary())
            rows = pa.array(owner[head])
            yield pa.RecordBatch.from_arrays(
                [part.column("document").take(rows), part.column("owner").take(rows), pa.array((first - words.first[owner[head]]).astype(np.int32)),
                 pa.array(dealt_by.view(np.int64)), cells], names=["document", "owner", "start", "anchor", "words"])

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = stored(documents.join(shared, F.col("owner") == F.col("of")).select("document", "owner", "text", "shared", "often")
                      .mapInArrow(list_segments, "document long, owner long, start int, anchor long, words binary")
                      .select("document", "owner", "start", F.xxhash64("anchor", "words").alias("segment"),
                              F.pmod("anchor", F.lit(size // SHARD_TEXT + 1)).alias("shard"), "words"), "substring_dedup")
    dealt = segments.select("segment", "document", "words", "shard").repartition("shard")
    distinct = dealt.groupBy("shard", "segment").agg(F.min("document").alias("first"), F.first("words").alias("words"))

    def search(table: pa.Table) -> pa.Table:
        sizes = np.array([len(w.as_buffer()) // 4 for w in table.column("words")])
        owners = table.column("first").to_numpy()
        ends = np.cumsum(sizes + 1)
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        symbols = np.zeros(ends[-1], np.int64)
        values = np.frombuffer(b"".join(w.as_buffer() for w in table.column("words")), "<u4")
        symbols[inside] = np.unique(values, return_inverse=True)[1] + 1
        index = FmIndex(symbols)
        length, low, high = index.matching(symbols, window)
        owner = np.repeat(owners, sizes + 1)
        full = np.flatnonzero(length == window)
        # Ranges of equally long patterns are equal or apart, so their minima can be taken in a row.
        heads, which = np.unique(low[full], return_inverse=True)
        tails = np.zeros(len(heads), np.int64)
        tails[which] = high[full]
        held = np.append(owner[index.order], LAST)
        earliest = np.minimum.reduceat(held, np.column_stack([heads, tails]).ravel())[::2] if len(heads) else heads
        best = owner.copy()
        best[full] = earliest[which]
        windows = sizes - window + 1
        at = np.cumsum(windows)
        place = np.arange(at[-1]) + np.repeat(ends - 1 - windows - (at - windows), windows)
        return pa.table({"found": table.column("segment"), "earliest": pa.ListArray.from_arrays(
            pa.array(np.append(0, at).astype(np.int32)), pa.array(best[place]))})

    answers = stored(distinct.groupBy("shard").applyInArrow(search, "found long, earliest array<long>"), "substring_dedup")
    later = F.filter(F.transform("earliest", lambda e, i: F.when(e < F.col("document"), F.col("start") + i)), lambda p: p.isNotNull())
    repeats = (segments.select("document", "owner", "start", "segment").join(answers, F.col("segment") == F.col("found"))
               .select(F.col("document").alias("by"), F.col("owner").alias("of"), later.alias("places")).where(F.size("places") > 0)
               .groupBy("by", "of").agg(F.flatten(F.collect_set("places")).alias("repeats")))

    def cut(batches):
        for part, words in _rows(batches):
            total = len(words.starts)
            column = part.column("repeats")
            at = column.flatten().to_numpy() + np.repeat(words.first[:-1], column.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(total + window + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[:total] > 0
            counted = np.append(0, np.cumsum(gone))
            # Kept words move up, each with one byte after it for the space.
            begins, lasts = words.starts[~gone], words.ends[~gone]
            size = lasts - begins + 1
            ends = np.append(0, np.cumsum(size))
            data = np.append(words.data, np.uint8(32))[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], size)]
            data[ends[1:] - 1] = 32
            kept = words.first - counted[words.first]
            stop = ends[kept]
            data = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("document"), pa.array(np.diff(words.first)), pa.array(np.diff(counted[words.first])),
                 pa.array([data[a : max(a, b - 1)] for a, b in zip(stop[:-1], stop[1:])], pa.binary()).cast(pa.string())],
                names=["document", "n_words", "n_removed", "kept"])

    return (documents.join(repeats, (F.col("document") == F.col("by")) & (F.col("owner") == F.col("of")), "left").select("document", "text", "repeats")
            .mapInArrow(cut, "document long, n_words long, n_removed long, kept string")
            .select(F.nullif("document", F.lit(LAST)).alias(id), "n_words", "n_removed", "kept"))
