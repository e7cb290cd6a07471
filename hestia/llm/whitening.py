"""Whitening embeddings along their leading principal components.

The covariance matrix is never built. Its products with a few vectors at a time
are sums over packed blocks of the distinct vectors, centred before they are
multiplied, and these products are all that the eigenvalue solver asks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.llm.eigenpairs import EPS, leading_eigenpairs
from hestia.sources.storage import stored

BLOCK_CELLS = 1 << 20


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as bytes, which workers read much faster than lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _rows(batch, "x").astype("<i8")
            for part in np.split(cells, range(height := max(1, BLOCK_CELLS // cells.shape[1]), len(cells), height)):
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], names=["cells"])

    return vectors.mapInArrow(run, "cells binary")


def _summed(blocks: DataFrame, size: int, each: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of an array that `each` makes of every block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column("cells"):
                part = each(np.frombuffer(cells.as_buffer(), "<i8").reshape(-1, size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    found = blocks.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found.column("value").to_numpy()


def whiten(vectors: DataFrame, components: int = 4, id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Every vector along the leading principal components, each scaled to variance 1.

    A vector's entries count as x = floor(scale * entry). Mean and covariance are
    those of the distinct x vectors, n of them. Returns the id, component (from 1,
    by falling variance), n, deviation (n * n times the vector's squared distance
    from the mean, exact; null where it exceeds 64 bits), whitened, explained (the
    component's share of the total variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity, at most).

    Rows whose vector is null or holds null or non-finite entries are left out.
    Short vectors count as filled with zeros. Repeated rows and rows without an id
    are returned each. Components without variance are left out, so a table with
    fewer than two distinct vectors gives no rows. Other columns are ignored.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    held = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(F.col(vector).isNotNull() & usable)
    size = held.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = vectors.schema[id].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double"
    x = F.transform("vector", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    filled = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    held = held.select("id", filled.alias("x"))
    pairs = np.zeros(0), np.zeros((size, 0))
    if size:
        blocks = stored(_packed(held.select("x").distinct()), "whitening")
        *sums, n = _summed(blocks, size, lambda b: np.append(b.sum(axis=0), len(b)), "long").tolist()
        sums = np.array(sums, np.int64)
        mean = sums / n

        def product(directions: np.ndarray) -> np.ndarray:
            def each(block):
                centred = block - mean
                return centred.T @ (centred @ directions)
            return _summed(blocks, size, each).reshape(directions.shape) / n

        trace = float(_summed(blocks, size, lambda b: np.square(b - mean).sum(axis=0)).sum()) / n
        if trace > 0:
            pairs = leading_eigenpairs(product, size, components)
            real = pairs[0] > size * EPS * trace
            pairs = pairs[0][real], pairs[1][:, real]
    values, axes = pairs
    if not len(values):
        return (vectors.sparkSession.createDataFrame([], schema + ", explained double, identity_error double").withColumnRenamed("id", id))
    turn = axes / np.sqrt(values)

    def squares(block):
        white = (block - mean) @ turn
        return white.T @ white

    error = float(np.abs(_summed(blocks, size, squares).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            cells = _rows(batch, "x")
            far = n * cells - sums
            fits = np.square(n * cells.astype(float) - sums).sum(axis=1) < 2.0**63
            deviation = pa.array(np.square(far).sum(axis=1), mask=~fits)
            row = pa.array(np.repeat(np.arange(len(cells)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(cells))),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array(((cells - mean) @ turn).ravel())],
                names=["id", "component", "n", "deviation", "whitened"])

    explained = F.element_at(F.array(*map(F.lit, (values / trace).tolist())), F.col("component"))
    return (held.mapInArrow(run, schema).withColumn("explained", explained).withColumn("identity_error", F.lit(error))
            .withColumnRenamed("id", id))
