"""Toxicity of a text from its nearest labelled examples.

Texts are vectors of TF-IDF weights over all their words, and over the
word beginnings that tell the labels apart; such terms weigh more. The labelled examples lie in an
inverted index: each term lists the examples that hold it, in blocks with their
highest weight. A text's bound for a block is the sum over its terms of weight times
block maximum; only the lists of blocks that can still hold a neighbour are read, so the
nearest examples by cosine are exact. Their votes, weighted by similarity, give the
score and the evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.llm.words import Words, mix, sliced, words_of

MOST_EXAMPLES = 20_000
INDEXED = 4096
MOST_TERMS = 2048
LEAST_TEXTS = 3
LEAST_RATIO = 8.0
BEGINNINGS = (5, 6, 7)
BLOCK = 64
FIRST_BLOCKS = 3
QUERIES = 256
NEIGHBOURS = 15
# A term in more than this share of the examples has no weight unless it tells the labels apart; other
# terms that tell nothing weigh this much of their IDF. In few examples, one in up to COMMON_TEXTS counts.
COMMON = 0.01
COMMON_TEXTS = 20
NEUTRAL = 0.02
PRIOR_WEIGHT = 0.2
LETTER = np.arange(256, dtype=np.uint8)
LETTER[65:91] += 32


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all words, then of all word beginnings of some texts, whose they are, and the number of words."""
    words = words_of(column)
    lower, owner = LETTER[words.data], words.text
    # Full stops and commas at a word's end are not part of it.
    ends = np.maximum(words.ends - np.isin(lower[words.ends - 1], (44, 46)), words.starts + 1) if len(owner) else words.ends
    parts = [Words(words.data, words.starts, ends, words.first).hashes(lower)]
    for size in BEGINNINGS:
        longer = np.flatnonzero(ends - words.starts > size)
        cut = Words(words.data, words.starts[longer], words.starts[longer] + size, words.first)
        parts.append(cut.hashes(lower) + np.uint64(size))
        owner = np.append(owner, words.text[longer])
    return np.concatenate(parts), owner, len(parts[0])


def _counted(column: pa.Array, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order of the texts, and how often each stands there.

    Terms are all words, and the word beginnings among the `telling` terms (sorted).
    """
    term, owner, words = _terms(column)
    if len(telling):
        begun = term[words:]
        kept = words + np.flatnonzero(telling[np.minimum(np.searchsorted(telling, begun), len(telling) - 1)] == begun)
        term, owner = np.append(term[:words], term[kept]), np.append(owner[:words], owner[kept])
    else:
        term, owner = term[:words], owner[:words]
    key = mix(term ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, at, times = np.unique(key, return_index=True, return_counts=True)
    order = np.argsort(owner[at], kind="stable")
    return owner[at][order], term[at][order], times[order]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges [start, start + size), and which range each is of."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


class Examples:
    """An inverted index of labelled texts, with the highest weight of every term in every block of them."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, times: np.ndarray, labels: np.ndarray, ids: np.ndarray,
                 telling: dict[int, float], prior: float):
        self.labels, self.ids, self.prior = labels, ids, prior
        self.terms, at, texts = np.unique(term, return_inverse=True, return_counts=True)
        common = max(COMMON * len(ids), COMMON_TEXTS)
        self.unseen = NEUTRAL * np.log(common)
        self.weights = NEUTRAL * np.maximum(0, np.log(common / texts))
        self.telling = np.array(sorted(telling), np.uint64)
        known = np.isin(self.terms, self.telling)
        self.weights[known] = [telling[t] for t in self.terms[known].tolist()]
        held = np.log1p(times) * self.weights[at]
        length = np.sqrt(np.bincount(owner, held**2, minlength=len(ids)))
        kept = held > 0
        owner, at, held = owner[kept], at[kept], (held / np.maximum(length[owner], 1e-9))[kept]
        order = np.lexsort((owner, at))
        self.rows, at, self.held = owner[order].astype(np.int32), at[order], held[order].astype(np.float32)
        block = self.rows // BLOCK
        heads = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (block[1:] != block[:-1]))[: len(at)])
        self.starts, self.blocks = np.append(heads, len(at)), block[heads]
        self.highest = np.maximum.reduceat(self.held, heads) if len(heads) else self.held
        self.first = np.searchsorted(at[heads], np.arange(len(self.terms) + 1))

    def _nearest(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest cosines of some texts' vectors, and whose they are."""
        count = len(self.labels)
        blocks, k = -(-count // BLOCK), min(NEIGHBOURS, count)
        entry, which = _ranges(self.first[term], self.first[term + 1] - self.first[term])
        cell = query[which] * blocks + self.blocks[entry]
        bounds = np.bincount(cell, weight[which] * self.highest[entry], minlength=rows * blocks).reshape(rows, blocks)
        cosine = np.zeros(rows * count)
        done = np.zeros(rows * blocks, bool)

        def read(wanted: np.ndarray) -> None:
            used = np.flatnonzero(wanted[cell] & ~done[cell])
            place, of = _ranges(self.starts[entry[used]], np.diff(self.starts)[entry[used]])
            source = which[used][of]
            cosine[:] += np.bincount(query[source] * count + self.rows[place], weight[source] * self.held[place], minlength=len(cosine))
            done[:] |= wanted

        best = np.zeros((rows, blocks), bool)
        np.put_along_axis(best, np.argpartition(-bounds, min(FIRST_BLOCKS, blocks) - 1, axis=1)[:, :FIRST_BLOCKS], True, 1)
        read(best.ravel())
        # A block whose bound is below the kth cosine found so far holds no neighbour; rounding gets some room.
        kth = -np.partition(-cosine.reshape(rows, count), k - 1, axis=1)[:, k - 1]
        read((bounds * (1 + 1e-5) >= np.maximum(kth, 1e-12)[:, None]).ravel())
        table = cosine.reshape(rows, count)
        found = np.argpartition(-table, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(table, found, 1)
        order = np.lexsort((found, -near))
        return np.take_along_axis(near, order, 1), np.take_along_axis(found, order, 1)

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the cosines of its nearest examples, falling, and their places in `ids`."""
        owner, term, times = _counted(column, self.telling)
        at = np.searchsorted(self.terms, term)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == term if len(self.terms) else np.zeros(len(term), bool)
        weight = np.log1p(times) * np.where(known, self.weights[at] if len(self.terms) else 0.0, self.unseen)
        length = np.sqrt(np.bincount(owner, weight**2, minlength=len(column)))
        used = known & (weight > 0)
        owner, at, weight = owner[used], at[used], weight[used] / length[owner[used]]
        parts = []
        for first in range(0, len(column), QUERIES):
            low, high = np.searchsorted(owner, [first, first + QUERIES])
            parts.append(self._nearest(owner[low:high] - first, at[low:high], weight[low:high], min(QUERIES, len(column) - first)))
        return tuple(np.concatenate(x) for x in zip(*parts))

    def votes(self, column: pa.Array) -> tuple[np.ndarray, list]:
        """Score of each text and the ids of the examples that speak for label 1."""
        if not len(self.labels) or not len(column):
            return np.full(len(column), self.prior), [[] for _ in range(len(column))]
        cosine, which = self.nearest(column)
        weight, label = cosine**2, self.labels[which]
        score = ((weight * label).sum(axis=1) + PRIOR_WEIGHT * self.prior) / (weight.sum(axis=1) + PRIOR_WEIGHT)
        return score, [self.ids[w[s]][:3].tolist() for w, s in zip(which, (label == 1) & (cosine > 0))]


def learn_examples(texts: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text",
                   most: int = MOST_EXAMPLES) -> Examples:
    """An index of labelled texts, learned from `most` of them at most: those with the lowest hash of their id.

    All of these tell how much a term weighs; the first INDEXED of them are the
    examples. Rows with a null label or id take no part; of repeated ids one label is
    used. Without labelled texts every score is 0.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(id), id).limit(most))
    known = texts.select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id).select(F.col(id).alias("id"), "text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                term, owner, _ = _terms(part.column("text"))
                order = np.lexsort((owner, term))
                term, owner = term[order], owner[order]
                once = np.append(True, (term[1:] != term[:-1]) | (owner[1:] != owner[:-1]))[: len(term)]
                term, owner = term[once], owner[once]
                heads = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
                marked = part.column("label").to_numpy()[owner].astype(np.int64)
                if len(heads):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term[heads].view(np.int64)), pa.array(np.add.reduceat(marked, heads)),
                         pa.array(np.diff(np.append(heads, len(term))))], names=["term", "marked", "texts"])

    total, marked = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (marked + 0.5) / (total + 1) if total else 0.0
    ratio = (F.col("marked") + 0.1) / (F.col("texts") - F.col("marked") + 0.1) / max(prior / (1 - prior), 1e-6)
    terms = (known.mapInArrow(count, "term long, marked long, texts long").groupBy("term")
             .agg(F.sum("marked").alias("marked"), F.sum("texts").alias("texts"))
             .where((F.col("marked") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
             .orderBy(F.desc(F.col("marked") * F.log(ratio)), "term").limit(MOST_TERMS).collect())
    telling = {r["term"] % 2**64: math.log(1 + total / r["texts"]) for r in terms}

    told = np.array(sorted(telling), np.uint64)

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                owner, term, times = _counted(part.column("text"), told)
                ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.ListArray.from_arrays(ends, pa.array(term.view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], names=["id", "label", "terms", "times"])

    shown = known.join(F.broadcast(chosen.orderBy(F.xxhash64(id), id).limit(INDEXED).select(F.col(id).alias("of"))), F.col("id") == F.col("of"))
    found = shown.select("id", "text", "label").mapInArrow(list_terms, "id long, label int, terms array<long>, times array<int>").toArrow()
    # Examples of a kind lie together, so that the blocks' maxima tell them apart.
    found = found.sort_by([("label", "descending"), ("id", "ascending")]).combine_chunks()
    lists = found.column("terms").combine_chunks()
    return Examples(np.repeat(np.arange(found.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy().view(np.uint64),
                    found.column("times").combine_chunks().flatten().to_numpy(), found.column("label").to_numpy(), found.column("id").to_numpy(), telling, prior)


def score_texts(texts: DataFrame, examples: Examples, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `evidence`, ids of up to three near examples with label 1.

    A null or empty text, like any that shares no term with the examples, gets the
    share of label 1 among these. Former columns of these names are replaced; an empty
    table stays empty. Texts are scored whole, in slices of some megabytes.
    """
    texts = texts.drop("score", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text):
                score, evidence = examples.votes(part.column(text))
                yield part.append_column("score", pa.array(score)).append_column("evidence", pa.array(evidence, pa.list_(pa.int64())))

    fields = ", ".join(f"`{c}` {t}" for c, t in texts.dtypes)
    return texts.mapInArrow(run, f"{fields}, score double, evidence array<bigint>")
