"""Exact top-k neighbours by integer inner product, by histogram selection.

Every query is scored against every other vector, block against block. The
kth best score of each query is found by narrowing: a pass counts scores in
wide bins, the next ones in ever narrower bins inside the one that holds the
kth value. A last pass keeps the scores above that value and, of those equal
to it, the smallest ids. A block reports only its own k best scores in a pass;
lower ones can't move the kth value.

Blocks meet in a plain product of stored blocks: neither side is copied for the
other or sent through the driver, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.sources.storage import checkpointed

GROUP_ROWS = 8192
QUERY_ROWS = 1024
# Blocks of queries that one task holds, while it reads the blocks of vectors one by one.
HELD_BLOCKS = 8
BIN_BITS = (24, 12, 0)
BLOCK = "ids binary, size int, cells binary"
LOWEST = np.iinfo(np.int64).min + 1


def _cells(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of whole numbers, short ones filled with zeros, and which are usable."""
    offsets = np.asarray(column.offsets)
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    at = np.arange(sizes.max(initial=0))
    inside = at < sizes[:, None]
    rows = np.where(inside, np.append(values, 0.0)[np.where(inside, offsets[:-1, None] + at, len(values))], 0.0)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(rows).all(axis=1)
    return np.floor(np.where(usable[:, None], rows, 0.0) * scale).astype(np.int64), usable


def _packed(vectors: DataFrame, id: str, vector: str, scale: int, kept: str) -> DataFrame:
    """Blocks of usable vectors; `kept` names columns of `vectors` that blocks keep as int64."""
    names = kept.split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("part").to_numpy()
            cells, usable = _cells(batch.column(vector), scale)
            for g in np.unique(group[usable]):
                for rows in np.split(at := np.flatnonzero(usable & (group == g)), range(GROUP_ROWS, len(at), GROUP_ROWS)):
                    held = [batch.column(n).to_numpy(zero_copy_only=False)[rows].astype(np.int64).tobytes() for n in (id, *names)]
                    yield pa.RecordBatch.from_pydict(
                        {"part": [g], "ids": held[:1], "size": pa.array([cells.shape[1]], pa.int32()),
                         "cells": [cells[rows].tobytes()]} | {n: [h] for n, h in zip(names, held[1:])})

    return vectors.mapInArrow(run, "part long, " + BLOCK + "".join(f", {n} binary" for n in names))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = min(a.shape[1], b.shape[1])
    a, b = a[:, :size], b[:, :size]
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * size
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _per_pair(pairs: DataFrame, k: int, schema: str, pick: Callable) -> DataFrame:
    """Rows that `pick` makes of every (query block, block) pair's scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = lambda name: np.frombuffer(batch.column(name)[row].as_buffer(), np.int64)
                queries, ids = of("q_ids"), of("ids")
                scores = _scores(of("q_cells").reshape(len(queries), -1), of("cells").reshape(len(ids), -1))
                yield pa.RecordBatch.from_arrays(pick(queries, ids, scores, of("bin"), of("missing")),
                                                 names=[c.split()[0] for c in schema.split(", ")])

    return pairs.mapInArrow(run, schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding",
            scale: int = 1024) -> DataFrame:
    """The k best-scoring rows of `vectors` for each row of `queries`.

    A component x counts as floor(scale * x); the score is the inner product
    of these whole numbers, and ties go to the smaller id. Returns query_id,
    rank (from 1), vec_id and score. A query gets no row for its own id, and
    fewer than k rows where fewer vectors exist. Null vectors, those with a
    null or non-finite component and rows without an id take no part; short
    vectors count as filled with zeros; a repeated row of `vectors` counts
    once for each time it stands there, a repeated query once.
    """
    vectors = vectors.select(id, vector).where(F.col(id).isNotNull() & F.col(vector).isNotNull())
    queries = queries.select(id, vector).where(F.col(id).isNotNull() & F.col(vector).isNotNull()).dropDuplicates([id])
    groups = vectors.select(id).count() // GROUP_ROWS + 1
    parts = queries.select(id).count() // QUERY_ROWS + 1
    spread = vectors.withColumn("part", F.pmod(F.xxhash64(id), F.lit(groups))).repartition(groups, "part")
    blocks = checkpointed(_packed(spread, id, vector, scale, ""))
    state = queries.select(F.col(id).alias("query_id"), F.lit(0).cast("long").alias("bin"),
                           F.lit(k).cast("long").alias("missing"))

    def pairs(state: DataFrame) -> DataFrame:
        asked = (queries.join(state.hint("merge"), queries[id] == state.query_id)
                 .withColumn("part", F.pmod(F.xxhash64(id), F.lit(parts))).repartition(parts, "part"))
        asked = checkpointed(_packed(asked, id, vector, scale, "bin missing").select(
            F.col("ids").alias("q_ids"), F.col("cells").alias("q_cells"), "bin", "missing"))
        return blocks.crossJoin(asked.coalesce(parts // HELD_BLOCKS + 1).hint("shuffle_replicate_nl"))

    def within(queries, ids, scores, held, bits):
        """Whether a score is another row's and in the query's bin of that width."""
        other = ids != queries[:, None]
        return other if bits is None else other & ((scores >> bits) == held[:, None])

    for before, bits in zip((None, *BIN_BITS), BIN_BITS):
        def count(queries, ids, scores, held, missing, before=before, bits=bits):
            usable = within(queries, ids, scores, held, before)
            best = np.where(usable, scores, LOWEST)
            n = min(k, best.shape[1])
            best = -np.sort(np.partition(-best, n - 1, axis=1)[:, :n], axis=1)
            real = np.arange(n) < usable.sum(axis=1)[:, None]
            return [pa.array(np.repeat(queries, n)[real.ravel()]), pa.array((best >> bits).ravel()[real.ravel()])]

        counted = _per_pair(pairs(state), k, "query_id long, bin long", count).groupBy("query_id", "bin").count()
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = F.sum("count").over(down)
        state = checkpointed(
            counted.withColumn("reached", reached).withColumn("last", F.lead("bin").over(down).isNull())
            .join(state.select("query_id", "missing").hint("merge"), "query_id")
            .where((F.col("reached") - F.col("count") < F.col("missing")) & ((F.col("reached") >= F.col("missing")) | F.col("last")))
            .select("query_id", "bin", (F.col("missing") - F.col("reached") + F.col("count")).alias("missing")))

    def keep(queries, ids, scores, kth, missing):
        other = within(queries, ids, scores, kth, None)
        order = np.argsort(ids, kind="stable")
        equal = ((scores == kth[:, None]) & other)[:, order]
        equal &= np.cumsum(equal, axis=1) <= missing[:, None]
        taken = (scores > kth[:, None]) & other
        taken[:, order] |= equal
        row, column = np.nonzero(taken)
        return [pa.array(queries[row]), pa.array(ids[column]), pa.array(scores[row, column])]

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_per_pair(pairs(state), k, "query_id long, vec_id long, score long", keep)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
