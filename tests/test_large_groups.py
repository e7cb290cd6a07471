"""Medians, as-of joins, new ids and request ranges where one key holds many rows."""

from __future__ import annotations

import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from hestia.operators import history, medians
from hestia.operators.valuation import estimate_listing_values
from hestia.streaming.leads import merge_ranges, unseen


def test_medians_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(medians, "SMALL", 5)
    monkeypatch.setattr(medians, "BINS", 4)
    random = np.random.default_rng(1)
    groups = {"odd": random.lognormal(3, 2, 301).tolist(), "even": random.standard_normal(400).tolist(), "same": [2.5] * 50,
              "two": [1.0] * 20 + [9.0] * 20, None: [float(x) for x in range(11)], "small": [3.0, 1.0], "tiny": [5e-324, 1e300] * 4}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("odd", None), ("odd", float("nan")), ("empty", None)]
    got = {r["k"]: (r["count"], r["median"]) for r in medians.group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert got[k] == (len(values), pytest.approx(statistics.median(values), rel=1e-15))


@pytest.mark.parametrize("busiest", [0, 4, 10**6])
def test_views_show_the_revision_in_force(spark, monkeypatch, busiest):
    monkeypatch.setattr(history, "BUSIEST", busiest)
    random = np.random.default_rng(2)
    hours = lambda n: int(random.integers(0, n))
    # Made-up rows: one busy listing, views before any revision, revisions at the same moment, redelivered views.
    views = [(i, ["a", "", None][i % 3], 1 if i % 2 else hours(6), hours(400)) for i in range(400)]
    changes = [(i, hours(5), 24 * hours(16), f"t{i}", i) for i in range(60)]
    at = lambda h: f"timestamp '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, {h})"
    view_table = spark.createDataFrame(views + views[::7], "seq long, owner string, property_id long, h int").withColumn("viewed_at", F.expr(at("h"))).drop("h")
    change_table = (spark.createDataFrame(changes, "revision_id long, property_id long, h int, title string, price long")
                    .withColumn("changed_at", F.expr(at("h"))).withColumn("city", F.col("title")).drop("h"))
    want = {}
    for seq, owner, listing, h in views:
        before = [(c[2], c[0], c[3]) for c in changes if c[1] == listing and c[2] <= h]
        want[seq] = (owner or "guest", listing, max(before)[2] if before else None)
    got = history.views_as_shown(view_table, change_table).collect()
    assert len(got) == len(want) and {r["seq"]: (r["owner"], r["property_id"], r["title"]) for r in got} == want


def test_comparable_sales_include_both_limits(spark):
    listings = spark.createDataFrame([(1, " Lyon", "Maison", 1000, 100), (2, "lyon", "maison", 900, 10), (3, "lyon", "maison", 1, None), (4, "x", "y", 5, 0)],
                                     "id long, city string, type string, price long, surface_m2 long")
    sizes = [79, 80, 100, 120, 121, 8, 12, 13]
    sales = spark.createDataFrame([(i, "LYON", "maison ", size * (i + 1), size, f"2020-01-{i + 1:02}") for i, size in enumerate(sizes)],
                                  "id long, city string, property_type string, sale_price long, surface_m2 long, sold_at string")
    sales = sales.unionByName(sales.withColumn("id", F.col("id") + 100))
    got = {r["id"]: tuple(r)[1:] for r in estimate_listing_values(listings, sales).collect()}
    assert got == {1: (3, 300.0, 1000 / 300.0), 2: (2, 65.0, 900 / 65.0), 3: (0, None, None), 4: (0, None, None)}


def test_ranges_of_seen_requests_stay_few(spark):
    numbers = spark.range(0, 3 << 20, 1, 8).where("id != 77").select(F.col("id").alias("low"), F.col("id").alias("high"))
    seen = merge_ranges(merge_ranges(numbers.where("low % 2 = 0")).select("low", "high").unionByName(numbers.where("low % 2 = 1")))
    assert seen.count() == 4
    requests = spark.createDataFrame([(76,), (77,), (77,), (3 << 20,)], "seq long")
    assert sorted(r["seq"] for r in unseen(requests, seen).collect()) == [77, 3 << 20]


def test_visits_of_a_busy_visitor_cross_days(spark, capsys):
    random = np.random.default_rng(4)
    # Made-up views: one visitor without a pause for four days, one with pauses around the limit, and copies.
    views = [(i, "busy", i % 7, 1200 * i) for i in range(300)]
    at = np.cumsum(random.choice([60, 1799, 1800, 1801, 50_000, 200_000], 300))
    views += [(1000 + i, "other", int(random.integers(0, 9)), int(t)) for i, t in enumerate(at)]
    want, last = [], {}
    for _, owner, listing, t in views:
        if owner not in last or t - last[owner] > 1800:
            want.append([owner, t, t, 0, set()])
        last[owner] = t
        want[-1][2:] = [t, want[-1][3] + 1, want[-1][4] | {listing}]
    frame = spark.createDataFrame(views + views[::9], "seq long, owner string, property_id long, t long").withColumn("viewed_at", F.timestamp_seconds("t"))
    found = history.visitor_sessions(frame)
    found.explain()
    assert "UpdatingSessions" not in capsys.readouterr().out, "all views of a visitor go through one task"
    got = found.select("owner", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "view_count", "listing_count").collect()
    assert sorted(map(tuple, got)) == sorted((*w[:4], len(w[4])) for w in want)


def _final_plan(frame):
    """The plan as it ran, with the shuffles that it used twice."""
    executed = frame._jdf.queryExecution()
    executed.executedPlan().executeCollect()
    return executed.executedPlan().toString()


def test_visits_are_found_in_one_shuffle_of_the_views(spark):
    # Made-up views: a visit over midnight, copies, and rows without a time, a listing or an owner.
    rows = [(1, "a", 7, "2026-01-01 23:50:00"), (2, "a", 8, "2026-01-02 00:20:00"), (2, "a", 8, "2026-01-02 00:20:00"), (3, "a", None, "2026-01-02 00:30:00"),
            (4, "a", 7, "2026-01-02 23:59:59"), (5, "a", 7, "2026-01-03 00:30:00"), (6, "a", 7, None), (7, None, 7, "2026-01-01 00:00:00"), (8, "", 7, "2026-01-01 00:00:00")]
    frame = spark.createDataFrame(rows, "seq long, owner string, property_id long, t string").withColumn("viewed_at", F.col("t").cast("timestamp"))
    found = history.visitor_sessions(frame)
    text = lambda c: F.date_format(c, "dd HH:mm:ss")
    got = found.select("owner", text("started_at"), text("ended_at"), "view_count", "listing_count").collect()
    assert sorted(map(tuple, got)) == [("a", "01 23:50:00", "02 00:30:00", 3, 2), ("a", "02 23:59:59", "02 23:59:59", 1, 1), ("a", "03 00:30:00", "03 00:30:00", 1, 1)]
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt and not [d for d in dealt if d.startswith("seq")], "views are shuffled once more to drop copies"
    assert "ReusedExchange" in _final_plan(found), "views are shuffled twice"


def test_estimates_keep_pairs_of_listings_and_sales_apart(spark, capsys):
    random = np.random.default_rng(6)
    sizes = [*range(40, 140, 3), 300]
    listings = spark.createDataFrame([(s, "a", "b", 1000, s) for s in sizes], "id long, city string, type string, price long, surface_m2 long")
    # Made-up sales: spread, nearly equal and equal prices per square metre, some of zero or less.
    rows = [(i, "a", "b", int(p), int(s), i) for i, (s, p) in enumerate(zip(random.integers(30, 170, 400), random.integers(-20_000, 300_000, 400)))]
    rows += [(1000 + i, "a", "b", 250_000 + i, 100, i) for i in range(300)] + [(2000 + i, "a", "b", 900, 300, i) for i in range(5)] + [(3000, "a", "b", 0, 50, 1)]
    sales = spark.createDataFrame(rows, "id long, city string, property_type string, sale_price long, surface_m2 long, sold_at long")
    found = estimate_listing_values(listings, sales)
    found.explain()
    assert not {"median(", "percentile("} & set(re.findall(r"median\(|percentile\(", capsys.readouterr().out)), "every pair is shuffled for its median"
    for row in found.collect():
        prices = [p / s for _, _, _, p, s, _ in rows if 80 * row["id"] <= 100 * s <= 120 * row["id"]]
        assert row["comparable_count"] == len(prices) and row["estimated_price"] == pytest.approx(statistics.median(prices) * row["id"], rel=1e-12)
