"""Dropping common lines, against brute force on small texts."""

from __future__ import annotations

import string
from collections import defaultdict

import pytest

from hestia.llm.line_dedup import drop_common_lines

NOTICE = "This text is free to share under the terms of its licence."
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITE = " \t\n\x0b\x0c\r"


def brute_force(rows: list[tuple], min_chars: int = 40, min_documents: int = 5) -> list[tuple]:
    holders, order = defaultdict(set), lambda doc: 2**63 if doc is None else doc
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc))
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == order(doc)]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


# Made-up texts: null, empty, white space only, repeated rows and ids, other scripts, lines just below and at both limits.
ROWS = ([(i, f"own line {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n\n{NOTICE}\nend {i}") for i in range(8)]
        + [(i, "É" * 40 + "\r\n" + "x" * 39 + "\n" + "y" * 40 + " ") for i in range(20, 25)] + [(25, "é" * 40), (26, "y" * 40), (26, "y" * 40)]
        + [(30 + i, "in four texts only: " + "z" * 30) for i in range(4)] + [(33, "in four texts only: " + "z" * 30 + "\nb")]
        + [(40, None), (41, ""), (42, " \n\t "), (None, f"{NOTICE}\na"), (None, f"{NOTICE}\nb\n{NOTICE}"), (43, f"{NOTICE}\n" * 3000)])


def test_common_lines_equal_brute_force(spark):
    texts = spark.createDataFrame([(*r, "a", 1) for r in ROWS], "doc_id long, text string, document string, place int").repartition(3)
    assert sorted(map(tuple, drop_common_lines(texts).collect()), key=repr) == brute_force(ROWS)


def test_rare_and_very_common_lines_are_treated_alike(spark, monkeypatch):
    from hestia.llm import line_dedup

    texts = spark.createDataFrame(ROWS, "doc_id long, text string")
    for limit in (0, 3):
        monkeypatch.setattr(line_dedup, "COMMONEST", limit)
        assert sorted(map(tuple, drop_common_lines(texts).collect()), key=repr) == brute_force(ROWS)


@pytest.mark.parametrize("text", [None, "one short line"])
def test_tables_without_common_lines(spark, text):
    texts = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in drop_common_lines(texts).collect()] == [(1, 1, 0, text or "")]
    assert drop_common_lines(texts.where("doc_id < 0")).collect() == []


def test_no_python_runs_in_tasks(spark):
    plan = drop_common_lines(spark.createDataFrame(ROWS, "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
