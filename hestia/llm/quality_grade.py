"""Graded text quality by ordinal regression on hashed words.

One set of weights is shared by all grades; ordered thresholds cut its scale
into them (cumulative logits). Features are hashed words and the shapes of
words: capitals, digits, symbols, repeats of the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.llm.words import sliced, words_of

BUCKETS = 1 << 14
SHAPES = 32
MOST_EXAMPLES = 8_000
ROUNDS = 150
RATE = 0.5
SHRINK = 1e-4
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>{}[]=~^\\")] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_SMALL = np.zeros(256, np.int64)
_SMALL[97:123] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of every feature present."""
    words = words_of(column)
    hashes, owner = words.hashes(), words.text
    if not len(owner):
        return owner, owner, owner.astype(float)
    count = lambda kind: (total := np.append(0, np.cumsum(kind[words.data])))[words.ends] - total[words.starts]
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    capitals = count(_CAPITAL)
    shape = ((count(_SYMBOL) > 0) + 2 * ((capitals > 0) & (count(_SMALL) == 0)) + 4 * (count(_DIGIT) > 0) + 8 * same
             + 16 * (words.data[words.ends - 1] == 33))
    size = np.diff(words.first)
    out = []
    for bucket, scale in ((hashes % np.uint64(BUCKETS), 1.0), (shape + BUCKETS, 6.0)):
        key, counts = np.unique(owner * (BUCKETS + SHAPES) + bucket.astype(np.int64), return_counts=True)
        text = key // (BUCKETS + SHAPES)
        out.append((text, key % (BUCKETS + SHAPES), scale * counts / size[text]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class GradeModel:
    """P(grade >= k) is the logistic function of weights · features - thresholds[k - 1]."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, column: pa.Array) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of every text."""
        text, bucket, value = _features(column)
        level = np.bincount(text, self.weights[bucket] * value, len(column))
        return _sigmoid(level[:, None] - self.thresholds)


def fit_grades(texts: DataFrame, grades: DataFrame, grade: str = "grade", text: str = "text", id: str = "doc_id", most: int = MOST_EXAMPLES) -> GradeModel:
    """Fit on at most `most` graded texts, those with the lowest hash of their id.

    Grades are whole numbers from 0 up; rows with a null grade or id take no part.
    """
    few = (grades.where(F.col(grade).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade"))
           .orderBy(F.xxhash64("id"), "id", "grade").limit(most))
    chosen = texts.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(few), "id")

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                owner, bucket, value = _features(part.column("text"))
                order = np.argsort(owner, kind="stable")
                cut = np.cumsum(np.bincount(owner, minlength=part.num_rows))[:-1]
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "grade": part.column("grade"),
                    "bucket": [b.astype("<i4").tobytes() for b in np.split(bucket[order], cut)],
                    "value": [v.astype("<f4").tobytes() for v in np.split(value[order], cut)]})

    rows = chosen.mapInArrow(embed, "id long, grade int, bucket binary, value binary").collect()
    rows.sort(key=lambda r: (r["id"] is None, r["id"] or 0, r["grade"]))
    grades = np.array([r["grade"] for r in rows], np.int64)
    steps = max(1, int(grades.max(initial=1)))
    weights, thresholds = np.zeros(BUCKETS + SHAPES), np.linspace(-0.5, 0.5, steps) if steps > 1 else np.zeros(1)
    if not rows:
        return GradeModel(weights, thresholds)
    bucket = np.frombuffer(b"".join(r["bucket"] for r in rows), "<i4")
    value = np.frombuffer(b"".join(r["value"] for r in rows), "<f4").astype(float)
    owner = np.repeat(np.arange(len(rows)), [len(r["bucket"]) // 4 for r in rows])
    seen_w, seen_t = np.full(len(weights), 1e-6), np.full(steps, 1e-6)
    for _ in range(ROUNDS):
        level = np.bincount(owner, weights[bucket] * value, len(rows))
        tail = np.hstack([np.ones((len(rows), 1)), _sigmoid(level[:, None] - thresholds), np.zeros((len(rows), 1))])
        # The likelihood of a grade is the difference of two tails.
        own = np.arange(len(rows))
        above, below = tail[own, grades], tail[own, grades + 1]
        share = np.maximum(above - below, 1e-9)
        d_above, d_below = above * (1 - above) / share, below * (1 - below) / share
        slope = np.bincount(bucket, (d_above - d_below)[owner] * value, len(weights)) / len(rows) - SHRINK * weights
        shift = np.array([(d_below[grades == k].sum() - d_above[grades == k + 1].sum()) for k in range(steps)]) / len(rows)
        seen_w += slope**2
        seen_t += shift**2
        weights += RATE * slope / np.sqrt(seen_w)
        thresholds = np.maximum.accumulate(thresholds + RATE * shift / np.sqrt(seen_t) + np.arange(steps) * 1e-6)
    return GradeModel(weights, thresholds)


def grade_texts(texts: DataFrame, model: GradeModel, text: str = "text", least: int = 1) -> DataFrame:
    """Add `expected_grade` and `tail`, the probability of grade `least` or more.

    A null or empty text has no features and gets what the thresholds alone
    give. Former columns of these names are replaced.
    """
    texts = texts.drop("expected_grade", "tail")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text):
                tails = model.tails(part.column(text))
                yield part.append_column("expected_grade", pa.array(tails.sum(axis=1))).append_column("tail", pa.array(tails[:, least - 1]))

    fields = ", ".join(f"`{c}` {t}" for c, t in texts.dtypes)
    return texts.mapInArrow(run, f"{fields}, expected_grade double, tail double")
