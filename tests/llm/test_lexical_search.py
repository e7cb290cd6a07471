"""Ranked lexical search against a brute-force ranking."""

from __future__ import annotations

import math
import re

import numpy as np

from hestia.llm import lexical_search
from hestia.llm.lexical_search import rank_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(texts: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(doc, terms(text)) for doc, text in texts if doc is not None]
    filled, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    result = []
    for item, words in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(w in t for _, t in held) + 1))) for w in words}
        scored = []
        for doc, t in held:
            m = 50 + 50 * len(t) * filled // total
            scored.append((-sum(weight[w] * (10**9 * t.count(w) // (1000 * t.count(w) + 20 * m)) for w in words), doc))
        result += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:k])]
    return sorted(result)


def tables(spark, seed: int = 3):
    # Made-up texts: null, empty, no terms, ties, repeated rows, other scripts, one very long text, clashing column names.
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "日本", "A_b", "x-y", "\x00"]
    text = lambda most: " ".join(words[i] for i in random.zipf(1.4, random.integers(1, most)) % len(words))
    texts = [(i, text(60)) for i in range(200)] + [(300 + i, "same tie W1, w2") for i in range(30)] * 2
    texts += [(500, None), (501, ""), (502, " ... "), (None, "w1 w2"), (503, "w5 " * 30000), (2**60, "only日本 É")]
    items = [(f"i{i}", text(20)) for i in range(12)] + [("i0", "W1"), ("empty", None), ("none", "unheard"), (None, "w1"), ("tie", "tie")]
    return (texts, items, spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id long, text string, item int, score string").repartition(3),
            spark.createDataFrame([(*i, 2) for i in items], "item_id string, text string, place int"))


def test_ranking_equals_brute_force(spark):
    texts, items, text_table, item_table = tables(spark)
    assert sorted(map(tuple, rank_texts(text_table, item_table, 10).collect())) == brute_force(texts, items, 10)


def test_narrow_tiles_and_several_blocks_give_the_same_ranking(spark, monkeypatch):
    for name, value in (("TILE_TERMS", 7), ("TILE_CELLS", 200), ("BLOCK_ITEMS", 4)):
        monkeypatch.setattr(lexical_search, name, value)
    texts, items, text_table, item_table = tables(spark, 8)
    assert sorted(map(tuple, rank_texts(text_table, item_table, 25).collect())) == brute_force(texts, items, 25)


def test_best_scores_keep_ties_of_smaller_ids():
    best = lexical_search._Best(2, 2)
    best.limit = 3
    best.add(np.array([[5, 0], [5, 1], [5, 9]]), np.array([9, 8, 7]))
    best.add(np.array([[5, 9], [6, 9]]), np.array([1, 2]))
    best.settle()
    assert list(zip(best.item, best.score, best.id)) == [(0, 6, 2), (0, 5, 1), (1, 9, 1), (1, 9, 2)]


def test_empty_tables(spark):
    _, _, texts, items = tables(spark)
    assert rank_texts(texts.where("doc_id < 0"), items, 5).collect() == []
    assert rank_texts(texts, items.where("item_id = ''"), 5).collect() == []
