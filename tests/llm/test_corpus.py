"""Text operators against brute force, an exact round trip and held-out labels."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hestia.llm import mixing, queries, substring_dedup, top_k
from hestia.llm.mixing import mix, repeated
from hestia.llm.page_text import extract_text, main_text
from hestia.llm.personal_data import BASE, find_personal_data, mask_personal_data
from hestia.llm.piece_encoding import decode_ids, encode_texts, read_model
from hestia.llm.quality_rules import text_statistics
from hestia.llm.set_join import _sets, _shared_marks, similar_texts
from hestia.llm.substring_dedup import remove_repeats
from hestia.llm.top_k import nearest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"p{i}" for i in range(40))
# Made-up texts: null, empty, blank, repeated rows, shared passages, long words, other scripts.
TEXTS = [
    (1, PASSAGE), (2, f"start {PASSAGE} end"), (3, f"start {PASSAGE} end"), (4, None), (5, ""), (6, " \n\t "), (7, "one"),
    (8, "One"), (9, "a b"), (10, " ".join(["the"] * 60)), (11, f"x\n{PASSAGE[:60]}\n{PASSAGE[:60]}\n"), (12, "日本語 テキスト ü 𝒳 ▁ \x00"),
    (13, "z" * 3000), (14, PASSAGE.replace("p39", "q39")), (15, "call +49 30 1234567 or a@b.example, 10.0.0.1, 300.1.1.1, 4111 1111 1111 1111"),
    (None, PASSAGE)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(*row, "s" if i % 3 else None, "clash") for i, row in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def test_repeated_passages_equal_brute_force(texts):
    first, want = {}, {}
    for doc, text in sorted(TEXTS, key=lambda r: (r[0] is None, r[0] or 0)):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) != doc:
                gone.update(range(i, i + 13))
        want[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(texts).collect()} == want


def test_a_passage_in_very_many_texts_is_spread_over_the_indexes(spark, monkeypatch):
    class SmallIndex(substring_dedup.FmIndex):
        def __init__(self, symbols):
            assert len(symbols) < 4000
            super().__init__(symbols)

    monkeypatch.setattr(substring_dedup, "FmIndex", SmallIndex)
    monkeypatch.setattr(substring_dedup, "SHARD_TEXT", 1024)
    monkeypatch.setattr(substring_dedup, "OFTEN", 50, raising=False)
    own = lambda doc, side: " ".join(f"{side}{doc}w{i}" for i in range(8))
    rows = [(doc, f"{own(doc, 'a')} {' '.join(PASSAGE.split()[:14])} {own(doc, 'b')}") for doc in range(400)]
    got = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {doc: (14, f"{own(doc, 'a')} {own(doc, 'b')}") if doc else (0, text) for doc, text in rows}


@pytest.mark.parametrize("size, similarity", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(texts, size, similarity):
    sets = {}
    for doc, text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets[2**63 if doc is None else doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = {2**63 if r[0] is None else r[0]: (r[1], r[2]) for r in similar_texts(texts, shingle=size, similarity=similarity).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}


def test_near_copies_among_texts_that_quote_the_same_passages(spark):
    # Made-up texts: a third of each is a passage that many quote, and every fourth text is an edited copy.
    random, rows = np.random.default_rng(5), []
    quotes = [[f"q{n}w{i}" for i in range(60)] for n in range(3)]
    for doc in range(120):
        if doc % 4 == 3:
            words = list(rows[doc - 1 - doc % 3])
            for at in random.integers(0, len(words), doc % 7):
                words[at] = f"new{doc}"
        else:
            words = [f"w{x}" for x in random.integers(0, 5000, random.integers(60, 180))] + quotes[doc % 3]
        rows.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in rows]
    label = list(range(len(rows)))
    pairs = [(a, b) for a, b in combinations(label, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_texts(texts, shingle=5, similarity=80).collect()}
    assert len(pairs) > 10 and got == dict(enumerate(label))


def test_near_copies_without_or_with_repeated_ids_are_compared_by_their_own_text(spark):
    # Made-up texts: ten pairs of near copies; one of each pair shares its id, or the lack of one, with others.
    pairs = [[f"t{n}w{i}" for i in range(100)] for n in range(10)]
    rows = [(n, " ".join(w)) for n, w in enumerate(pairs)] + [(None if n % 2 else 50, " ".join(w[:-1] + ["new"])) for n, w in enumerate(pairs)]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r["component_id"] for r in got) == sorted([*range(10)] * 2)


def test_shingles_are_distinct_and_sorted_in_each_text_whatever_lies_beside_it():
    column = pa.array(["a b", "", "x", None, "a b c d a b c", "q q q q q", " ", "A B"])
    runs, offsets = _sets(column, 3)
    assert np.diff(offsets).tolist() == [1, 0, 1, 0, 4, 1, 0, 1]
    for i in range(len(column)):
        mine = runs[offsets[i] : offsets[i + 1]]
        assert (np.diff(mine.astype(object)) > 0).all() and mine.tolist() == _sets(column[i : i + 1], 3)[0].tolist()
    assert runs[0] == runs[-1]
    assert [x.tolist() for x in _sets(column[:0], 3)] == [[], [0]]


def test_signatures_of_one_set_alone_are_dropped_without_a_join(spark):
    rows = [(1, [7, 8, 9]), (1, [7, 8, 9]), (2, [8, 9, 5]), (3, [9, 6]), (4, []), (5, None), (None, [6])]
    shared = _shared_marks(spark.createDataFrame(rows, "key long, marks array<long>"))
    assert {r["of"]: [m["mark"] for m in r["shared"]] for r in shared.collect()} == {1: [8, 9], 2: [8, 9], 3: [9]}
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("hashpartitioning(mark") == plan.count("Window [")


def test_pieces_equal_the_library_and_decode_back(texts):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), read_model(path)
    for row in decode_ids(encode_texts(texts, model), model).collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids)
    for to in ("text", "size", "new"):
        rows = encode_texts(texts, model, decoded=to).collect()
        assert sorted(r[to] for r in rows) == sorted(library.decode(library.encode(text or "")) for _, text in TEXTS)
    assert encode_texts(texts.where("doc_id < 0"), model, decoded="text").collect() == []


def test_personal_data_is_found_and_masked(texts):
    row = find_personal_data(texts).where("doc_id = 15").first()
    assert [(s["kind"], s["value"]) for s in row["spans"]] == [
        ("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567")]
    assert all(row["text"][s["start"] : s["end"]] == s["value"] for s in row["spans"]) and set(BASE) == {s["kind"] for s in row["spans"]}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(find_personal_data(texts)).collect()}
    assert masked[15] == "call <phone> or <email>, <ip>, 300.1.1.1, <card>"
    assert masked[4] is None and masked[1] == PASSAGE


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around published example numbers; ZZ is no country, its check digits are computed.
    odd = next(f"ZZ{n:02}12345678901234" for n in range(2, 99) if int(f"123456789012343535{n:02}") % 97 == 1)
    cases = [("DE89370400440532013000 BIC COBADEFFXXX", ["DE89370400440532013000"]),
             ("pay DE89 3704 0044 0532 0130 00 250 EUR", ["DE89 3704 0044 0532 0130 00"]),
             ("DE11 2222 GB82 WEST 1234 5698 7654 32 AND BE68 5390 0754 7034", ["GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034"]),
             ("DE88370400440532013000", []), (f"part {odd}", []), (f"account {odd}", [odd])]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for row in find_personal_data(texts).collect():
        spans = [s for s in row["spans"] if s["kind"] == "iban"]
        assert [s["value"] for s in spans] == cases[row["doc_id"]][1]
        assert all(row["text"][s["start"] : s["end"]] == s["value"] for s in spans)


def test_mix_reaches_targets(texts):
    rows = mix(texts, [1, 2]).collect()
    for source in (None, "s"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 3
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    words = sum(len(WORD.findall(r["text"])) for r in repeated(mix(texts, [1, 2])).collect())
    assert words == sum(r["taken"] for r in rows)


def test_mix_reaches_small_targets_and_follows_the_weights_in_order(spark, monkeypatch):
    # With few slots, as in a very large input, the smallest source's target is far below one slot.
    monkeypatch.setattr(mixing, "SLOTS", 64)
    monkeypatch.setattr(mixing, "LANE_SLOTS", 8)
    rows = [(i, "abc"[i % 3], "w " * 20) for i in range(1500)] + [(2000, "d", "five words are in here")]
    texts = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix(texts, [1, 2, 3])
    for row in mixed.groupBy("source", "target").agg({"taken": "sum"}).collect():
        assert abs(row["sum(taken)"] - row["target"]) <= 1 and row["sum(taken)"] > 0
    order = [r["source"] for r in repeated(mixed).orderBy("slot").collect()]
    share = {s: order.count(s) / len(order) for s in "abc"}
    for start in range(0, len(order) - 300, 100):
        assert all(abs(order[start : start + 300].count(s) / 300 - share[s]) < 0.15 for s in "abc")


def test_text_statistics_equal_brute_force(texts):
    for row in text_statistics(texts).collect():
        words = WORD.findall(row["text"] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (row["text"] or "").split("\n") if WORD.search(x)]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(twice), len(lines) - len(set(lines)))


def test_top_k_over_many_blocks_broadcasts_none(spark, monkeypatch, capsys):
    for name, rows in (("GROUP_ROWS", 16), ("QUERY_ROWS", 4), ("HELD_BLOCKS", 2)):
        monkeypatch.setattr(top_k, name, rows)
    cells = np.random.default_rng(3).integers(-4, 5, (150, 3))
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(cells)], "vec_id long, embedding array<float>")
    found = nearest(vectors, vectors.where("vec_id % 5 = 0"), 4, scale=1)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    want = {(q, n + 1, i, -s) for q in range(0, 150, 5)
            for n, (s, i) in enumerate(sorted((-int(cells[q] @ cells[i]), i) for i in range(150) if i != q)[:4])}
    assert {tuple(r) for r in found.collect()} == want


def test_top_k_with_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(40)] + [(40, None), (41, [None, 1.0]), (42, [float("nan"), 1.0]), (43, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in nearest(vectors, vectors.where("vec_id in (0, 5, 40)"), 10).collect()}
    usable = {i: [int(1024 * x) for x in (v + [0.0])[:2]] for i, v in rows if i < 40 or i == 43}
    want = set()
    for q in (0, 5):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:10]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    assert got == want


def test_page_text_leaves_boilerplate_out():
    # A made-up page with unclosed tags.
    page = ("<head><title>t</title></head><nav>menu</nav><div class='cookie-notice'>ok?</div><article><h1>A &amp; B</h1><p>one\n two<b>!"
            "<p>three<br>four<aside>more</aside><section class=comments>me too</section></article><footer>f</footer>")
    assert main_text(page) == "A & B\n\none two!\n\nthree four"
    assert main_text("<div>x</div><div class=a>y</div>", frozenset({"/div.a"})) == "x" and main_text("") == ""


@pytest.mark.parametrize("page", [
    "<html class=has-ads><body class='no-sidebar'><article>Story</article><div class=ads>Buy</div></body></html>",
    "<div class='layout sidebar-right'><div class='content has-ads'><article>Story</article></div><div class=sidebar>Top</div></div>",
    "<form><div class='content has-ads'><p>Story</p></div><div class=menu>Go</div></form>",
    "<div class=ad>Buy this and that</div><article>Story</article>"])
def test_page_text_keeps_what_stands_in_an_element_around_the_page(page):
    assert main_text(page) == "Story"


def test_page_text_follows_the_style_tree_of_the_site(spark):
    # Made-up pages: the body lies outside the teaser cards, a notice deep inside the article; some pages are stored twice.
    wrap = lambda x: "<div><div><div><div><div>" + x + "</div></div></div></div></div>"
    notice = wrap("<div class=legal>All rights reserved</div>")
    pages = [(f"http://a.example/{i}", f"<div class=text>Body {i}</div><article class=card>Teaser {i}</article>") for i in range(6)]
    pages += [(f"http://b.example/{i}", f"<article>{wrap(f'<p>Story {i}</p>')}{notice}</article>") for i in range(6)]
    pages += [(f"http://c.example/{i}", "<article><p>One story</p></article>") for i in range(6)]
    got = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert all(got[f"http://a.example/{i}"] == f"Body {i}\n\nTeaser {i}" for i in range(6))
    assert all(got[f"http://b.example/{i}"] == f"Story {i}" for i in range(6))
    assert all(got[f"http://c.example/{i}"] == "One story" for i in range(6))


def test_learned_verdicts_on_labelled_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    held = [(labels[r["doc_id"]]["toxic"], r["predicted"]) for r in queries.toxicity(spark, base).collect() if r["held_out"] and r["doc_id"] in labels]
    assert held.count((1, 1)) >= 0.85 * sum(t == 1 for t, _ in held)
    assert held.count((0, 0)) >= 0.93 * sum(t == 0 for t, _ in held)
    kept = [(labels[r["doc_id"]]["quality"], r["kept"]) for r in queries.quality_grades(spark, base).collect() if r["doc_id"] in labels]
    assert kept.count((1, True)) >= 0.98 * sum(q == 1 for q, _ in kept)
    assert kept.count((0, False)) >= 0.95 * sum(q == 0 for q, _ in kept)


def test_digest_of_an_empty_text(spark, data_root):
    rows = queries.token_digests(spark, f"{data_root}/sf0.001").limit(3).collect()
    assert all(len(r["ids_sha256"]) == len(hashlib.sha256(b"").hexdigest()) for r in rows)
