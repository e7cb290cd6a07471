"""Nearest labelled examples against brute force, and what they say of copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hestia.llm import toxicity
from hestia.llm.toxicity import Examples, _counted, learn_examples, score_texts


def made_up_texts(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [" ".join(f"w{x}" for x in random.zipf(1.3, random.integers(1, 80)) % 3000) for _ in range(count)]


def test_neighbours_equal_all_cosines(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "QUERIES", 7)
    texts, asked = made_up_texts(1, 300), pa.array(made_up_texts(2, 40) + [None, "", "unheard"])
    owner, term, times = _counted(pa.array(texts), np.zeros(0, np.uint64))
    examples = Examples(owner, term, times, np.arange(300) % 2, np.arange(300), {int(term[5]): 4.0, int(term[90]): 2.0}, 0.1)
    weight = dict(zip(examples.terms.tolist(), examples.weights.tolist()))

    def vectors(column):
        rows = [{} for _ in range(len(column))]
        for o, t, n in zip(*(x.tolist() for x in _counted(column, examples.telling))):
            rows[o][t] = np.log1p(n) * weight.get(t, examples.unseen)
        return [{t: v / (sum(x * x for x in r.values()) ** 0.5 or 1) for t, v in r.items()} for r in rows]

    held = vectors(pa.array(texts))
    cosine, which = examples.nearest(asked)
    for query, near, places in zip(vectors(asked), cosine, which):
        every = np.array([sum(v * e.get(t, 0) for t, v in query.items()) for e in held])
        assert near == pytest.approx(np.sort(every)[::-1][: len(near)], abs=1e-5)
        assert every[places] == pytest.approx(near, abs=1e-5)


def test_a_copy_of_a_labelled_text_follows_its_label(spark):
    # Hardly a word, or its beginning, stands in two of these texts, so only the copied text itself can tell its label.
    random = np.random.default_rng(3)
    texts = [" ".join(f"{x:012}" for x in random.integers(0, 10**12, random.integers(1, 80))) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    examples = learn_examples(table, labels)
    long = [i for i in range(200) if len(texts[i].split()) > 30]
    copies = spark.createDataFrame([(i, texts[i], 1.0) for i in long] + [(900, None, 1.0), (901, "", 1.0)], "doc_id long, text string, score float")
    got = {r["doc_id"]: r for r in score_texts(copies, examples).collect()}
    for i in long:
        assert (got[i]["score"] >= 0.3) == (i % 10 == 0) and (i in got[i]["evidence"]) == (i % 10 == 0)
    assert got[900]["score"] == got[901]["score"] == pytest.approx(0.1, abs=0.02)
    assert score_texts(copies.where("doc_id < 0"), examples).collect() == []


def test_without_labelled_texts(spark):
    table = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    examples = learn_examples(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [(r["score"], r["evidence"]) for r in score_texts(table, examples).collect()] == [(0.0, [])]
