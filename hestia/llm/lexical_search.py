"""Exact ranked lexical search by dense blocked matrix products.

A block of search items has a compact vocabulary. One pass over the texts keeps,
for each text, how often it holds terms of that vocabulary, and counts the
documents of every term. Then tiles of texts times vocabulary hold the terms'
impacts, tiles of vocabulary times items their weights, and BLAS multiplies
them in float64. All entries are whole numbers and tiles are narrow enough for
their sums to stay below 2^53, so every product is exact. Each task keeps the
best texts per item as it goes, with all ties until ids have settled them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.llm.words import Words, sliced, words_of
from hestia.sources.storage import stored

# A term is a run of digits, letters and all characters beyond ASCII.
PARTS_TERMS = np.ones(256, bool)
PARTS_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_TERMS = 1 << 17
BLOCK_ITEMS = 2048
TILE_TERMS = 1024
TILE_CELLS = 1 << 21
EXACT = 2**53
TOP_IMPACT = 1_000_000


def _terms(column: pa.Array) -> tuple[Words, np.ndarray]:
    words = words_of(column, PARTS_TERMS)
    return words, words.hashes(LOWER[words.data])


def _item_terms(items: DataFrame, id: str, text: str) -> DataFrame:
    """Distinct (item, term hash) pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                words, hashes = _terms(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(words.text)), pa.array(hashes.view(np.int64))], names=["item", "term"])

    kind = items.schema[id].dataType.simpleString()
    return items.select(F.col(id).alias("item"), F.col(text).alias("text")).where("item is not null").mapInArrow(run, f"item {kind}, term long").distinct()


def _counted(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Slices of texts with the counts of vocabulary terms in them, as packed arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                words, hashes = _terms(part.column("text"))
                at = np.searchsorted(vocabulary, hashes)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == hashes
                cells, times = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
                size = np.diff(words.first)
                # Sorted by term first, so that a vocabulary tile is one stretch.
                order = np.argsort(cells % len(vocabulary), kind="stable")
                row, term = np.divmod(cells[order], len(vocabulary))
                yield pa.RecordBatch.from_pydict({
                    "filled": [int((size > 0).sum())], "total": [int(size.sum())],
                    "ids": [part.column("id").to_numpy().astype("<i8").tobytes()], "sizes": [size.astype("<i8").tobytes()],
                    "rows": [row.astype("<i4").tobytes()], "terms": [term.astype("<i4").tobytes()], "times": [times[order].astype("<i4").tobytes()]})

    return texts.mapInArrow(run, "filled long, total long, ids binary, sizes binary, rows binary, terms binary, times binary")


def _documents_per_term(counted: DataFrame, size: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                total += np.bincount(np.frombuffer(terms.as_buffer(), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    found = counted.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    total = np.zeros(size, np.int64)
    total[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return total


class _Best:
    """The k best (score, id) pairs of every item so far; ties of the kth go to smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items, np.int64)
        self.item = self.score = self.id = np.zeros(0, np.int64)
        self.limit = 4 * items * k + (1 << 16)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.floor)
        self.item, self.id = np.append(self.item, item), np.append(self.id, ids[row])
        self.score = np.append(self.score, scores[row, item])
        if len(self.item) > self.limit:
            self.settle()

    def settle(self) -> None:
        order = np.lexsort((self.id, -self.score, self.item))
        item = self.item[order]
        heads = np.searchsorted(item, np.arange(len(self.floor)))
        rank = np.arange(len(item)) - heads[item]
        order = order[rank < self.k]
        self.floor[item[rank == self.k - 1]] = self.score[order][rank[rank < self.k] == self.k - 1]
        self.item, self.score, self.id = self.item[order], self.score[order], self.id[order]


def _scored(counted: DataFrame, item: np.ndarray, term: np.ndarray, weight: np.ndarray, filled: int, total: int, k: int) -> DataFrame:
    """The k best texts per item of each task; `item` and `term` pair up, sorted by term."""
    items = int(item.max()) + 1
    width = max(1, min(TILE_TERMS, (EXACT - 1) // (TOP_IMPACT * max(1, int(weight.max())))))
    tiles = [(low, *np.searchsorted(term, [low, low + width])) for low in range(0, len(weight), width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(items, k)
        for batch in batches:
            for at in range(batch.num_rows):
                of = lambda name, kind: np.frombuffer(batch.column(name)[at].as_buffer(), kind)
                ids, sizes, row, held, times = of("ids", "<i8"), of("sizes", "<i8"), of("rows", "<i4"), of("terms", "<i4"), of("times", "<i4").astype(np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * sizes * filled // total)[row])
                height = max(1, TILE_CELLS // max(width, items))
                for first in range(0, len(ids), height):
                    scores = np.zeros((min(height, len(ids) - first), items), np.int64)
                    for low, start, end in tiles:
                        a, b = np.searchsorted(held, [low, low + width])
                        inside = a + np.flatnonzero((row[a:b] >= first) & (row[a:b] < first + height))
                        texts, weights = np.zeros((len(scores), width)), np.zeros((width, items))
                        texts[row[inside] - first, held[inside] - low] = impact[inside]
                        weights[term[start:end] - low, item[start:end]] = weight[term[start:end]]
                        scores += (texts @ weights).astype(np.int64)
                    best.add(scores, ids[first : first + height])
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.id, best.score)], names=["place", "id", "score"])

    return counted.select("ids", "sizes", "rows", "terms", "times").mapInArrow(run, "place long, id long, score long")


def rank_texts(texts: DataFrame, items: DataFrame, k: int, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """The k best-scoring texts for each item, from all texts: item_id, rank (from 1), the text's id, score.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased. Rare terms weigh more, repeats in a text count ever less, and
    long texts need more of them (a saturating term-frequency score in whole
    numbers). Only scores above 0 count; equal ones are ranked by ascending id.

    Texts need whole-number ids; rows without an id take no part, repeated rows
    are ranked each. Items with the same id are one item with the terms of all
    their texts. Null and empty texts have no terms: as items they get no rows.
    Empty tables give no rows. Other columns are ignored, whatever their names.
    A task holds one text at a time at least, so memory follows the longest one.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = stored(_item_terms(items, item_id, item_text), "lexical_search")
    pairs, number = asked.agg(F.count("*"), F.count_distinct("item")).first()
    blocks = max(pairs // BLOCK_TERMS, number // BLOCK_ITEMS) + 1
    kind = items.schema[item_id].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, id long, score long")
    for block in range(blocks if pairs else 0):
        # The hash deals about BLOCK_TERMS pairs to a block, whatever the number of items.
        held = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if not held.num_rows:
            continue
        names = held.column("item").combine_chunks().dictionary_encode()
        vocabulary, term = np.unique(held.column("term").to_numpy().view(np.uint64), return_inverse=True)
        order = np.argsort(term, kind="stable")
        counted = stored(_counted(texts, vocabulary), "lexical_search")
        filled, total = counted.agg(F.sum("filled"), F.sum("total")).first()
        if not total:
            break
        documents = _documents_per_term(counted, len(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * d + 1))) for d in documents.tolist()], np.int64)
        best = _scored(counted, names.indices.to_numpy()[order].astype(np.int64), term[order], weight, filled, total, k)
        items_of = spark.createDataFrame(pa.table({"place": pa.array(np.arange(len(names.dictionary))), "item": names.dictionary}))
        found = found.unionByName(best.join(F.broadcast(items_of), "place").select("item", "id", "score"))
    down = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_id), "rank", F.col("id").alias(id), "score"))
