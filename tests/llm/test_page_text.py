"""Pages whose markup or column names could cost text. All pages are made up."""

from __future__ import annotations

import pytest

from hestia.llm.mixing import mix
from hestia.llm.page_text import extract_text, main_text


@pytest.mark.parametrize("page, text", [
    ("<article>One<svg/><p>Two</p></article>", "One\n\nTwo"),
    ("<article>One<svg class='a/b' /><p>Two</p><svg><text>no</text></svg></article>", "One\n\nTwo"),
    ("<article><title-card>One</title-card><select-box>Two</select-box></article>", "One\n\nTwo"),
    ("<article><p>One</p><div class='notice-board'>Two</div><div class='cookie-notice'>no</div></article>", "One\n\nTwo"),
    ("<article><p>One <span class='ad'>Buy <span>this</span> now</span> two <b>three</b></p></article>", "One two three"),
    ("<article><p>One <span class=ad>never closed</p><p>Two</p></article>", "One\n\nTwo")])
def test_markup_that_looks_like_something_else(page, text):
    assert main_text(page) == text


def test_a_branch_that_is_new_on_every_page_stays_in_spite_of_its_name(spark):
    page = lambda i, said: f"<article><p>Story {i}</p><div class='site notice'>{said}</div><div class='comments'>Reader {i}</div></article>"
    rows = [(f"http://a.example/{i}", page(i, f"Call {i}")) for i in range(6)] + [(f"http://b.example/{i}", page(i, "All rights")) for i in range(6)]
    got = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert all(got[f"http://a.example/{i}"] == f"Story {i}\n\nCall {i}" and got[f"http://b.example/{i}"] == f"Story {i}" for i in range(6))


def test_columns_of_any_name_stay(spark):
    names = ["site", "salt", "of", "unimportant", "part", "new", "last"]
    pages = spark.createDataFrame([("http://a.example", "<p>One", "old", *range(7))], "url string, html string, text string, " + ", ".join(f"{n} long" for n in names))
    assert extract_text(pages).first().asDict() == {"url": "http://a.example", "html": "<p>One", "text": "One", **dict(zip(names, range(7)))}
    assert extract_text(pages.where("url is null")).collect() == []
    names = ["order", "from", "of", "number", "words", "turns", "start", "row", "lane"]
    texts = spark.createDataFrame([(1, "s", "one two", *range(9))], "doc_id long, source string, text string, " + ", ".join(f"`{n}` long" for n in names))
    row = mix(texts, [1]).first().asDict()
    assert [row[n] for n in names] == list(range(9)) and row["taken"] == row["size"] == 2
    assert mix(texts.where("doc_id = 0"), [1]).collect() == []
