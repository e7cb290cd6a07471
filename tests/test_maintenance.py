"""Loads under unique rules, constraint reports and cascading deletes, on
small tables built here (including NULLs, repeated rows and chained
collisions)."""

from __future__ import annotations

import datetime as dt

from hestia.operators import maintenance as T

MEDIA = "id long, property_id long, url string, alt_text string, is_primary int"


def brute_force_insert(rows, rules, required):
    """One row at a time, skipping rows that collide with a kept row."""
    kept, skipped = [], []
    for r in sorted(rows, key=lambda r: r["id"] if r["id"] is not None else -1):
        if any(r[c] is None for c in required):
            skipped.append((r["id"], "not_null"))
            continue
        reason = None
        for name, cols, cond in rules:
            if cond is not None and not cond(r):
                continue
            key = tuple(r[c] for c in cols)
            if any(v is None for v in key):
                continue
            if any(tuple(k[c] for c in cols) == key and (cond is None or cond(k)) for k in kept):
                reason = name
                break
        if reason:
            skipped.append((r["id"], reason))
        else:
            kept.append(r)
    return sorted(k["id"] for k in kept), sorted(skipped)


def test_media_chain_matches_one_at_a_time(spark):
    rows = [
        (1, 10, "a", None, 0),  # kept
        (2, 10, "a", None, 1),  # same url as 1: skipped, so 3 may be primary
        (3, 10, "b", None, 1),  # kept as the only primary
        (4, 10, "c", None, 1),  # second primary: skipped
        (5, 11, "a", None, 1),  # other listing: kept
        (6, 11, None, None, 0),  # NULL url: skipped
        (7, 12, "x", None, 1),
        (7, 12, "y", None, 0),  # repeated id
        (8, 12, "x", None, 0),  # same url as 7
    ]
    df = spark.createDataFrame(rows, MEDIA)
    kept, skipped = T.load_listing_media(df)
    got_kept = sorted(r["id"] for r in kept.collect())
    got_skipped = sorted((r["id"], r["reason"]) for r in skipped.collect())
    assert kept.count() + skipped.count() == len(rows)
    assert got_kept[:4] == [1, 3, 5, 7]
    assert (2, "duplicate_url") in got_skipped
    assert (4, "duplicate_primary") in got_skipped
    assert (6, "not_null") in got_skipped
    assert (7, "duplicate_id") in got_skipped
    # Brute force on the rows whose ids are unique.
    uniq = [dict(zip(["id", "property_id", "url", "alt_text", "is_primary"], r))
            for r in rows if r[0] != 7]
    rules = [("duplicate_id", ("id",), None), ("duplicate_url", ("property_id", "url"), None),
             ("duplicate_primary", ("property_id",), lambda r: r["is_primary"] == 1)]
    want_kept, want_skipped = brute_force_insert(uniq, rules,
                                                 ("id", "property_id", "url", "is_primary"))
    k2, s2 = T.load_listing_media(spark.createDataFrame([tuple(r.values()) for r in uniq], MEDIA))
    assert sorted(r["id"] for r in k2.collect()) == want_kept
    assert sorted((r["id"], r["reason"]) for r in s2.collect()) == want_skipped


def test_second_load_adds_nothing(spark, data_root):
    from hestia.sources.tables import read_tables
    (sales,) = read_tables(spark, f"{data_root}/sf0.001", "sales_history")
    kept, skipped = T.load_sales_history(sales)
    assert kept.count() + skipped.count() == sales.count()
    again, rejected = T.load_sales_history(sales, existing=kept)
    assert again.count() == 0
    assert rejected.count() == sales.count()


def test_requests_keep_first_copy(spark):
    schema = ("id long, property_id long, full_name string, email string, phone string, "
              "preferred_contact string, message string, status string, created_at string")
    rows = [(1, None, "Ann", "a@x.test", None, None, "m", "Nouveau", "2026-01-01 10:00:00"),
            (2, None, "Ann", "a@x.test", None, None, "m2", "Nouveau", "2026-01-01 10:00:00"),
            (3, None, "Ann", "A@x.test", None, None, "m", "Nouveau", "2026-01-01 10:00:00")]
    kept, skipped = T.append_new_requests(spark.createDataFrame(rows, schema))
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]
    assert [(r["id"], r["reason"]) for r in skipped.collect()] == [(2, "duplicate_request")]


def test_constraint_report(spark):
    ts = dt.datetime(2026, 1, 1)
    tables = {
        "agencies": spark.createDataFrame(
            [(1, "A", "X", None, None, None, ts), (1, "A", "Y", None, None, None, ts)],
            "id long, name string, city string, region string, phone string, email string, "
            "created_at timestamp"),
        "network_sites": spark.createDataFrame([(1, "Bureau", 3, 1, 1, None), (9, "Siege", 3, 1, 1, None)],
                                               "agency_id long, site_type string, "
                                               "workstations_count long, printers_count long, "
                                               "vpn_enabled int, notes string"),
        "listings": spark.createDataFrame([], "id long, reference string, title string, "
                                          "type string, city string, postal_code string, "
                                          "price long, surface_m2 long, rooms long, "
                                          "status string, description string, "
                                          "energy_class string, created_at timestamp, "
                                          "updated_at timestamp, agency_id long"),
        "listing_media": spark.createDataFrame([(1, 5, "u", None, 1), (2, 5, "v", None, 1)], MEDIA),
        "listing_metrics": spark.createDataFrame([], "property_id long, monthly_views long, "
                                                 "buyer_interest_score double, "
                                                 "estimated_days_on_market long, "
                                                 "estimated_rent_yield double, "
                                                 "district_score double"),
        "sales_history": spark.createDataFrame([], "id long, property_type string, city string, "
                                               "sale_price long, surface_m2 long, "
                                               "sold_at date, agency_id long"),
        "contact_requests": spark.createDataFrame([], "id long, property_id long, "
                                                  "full_name string, email string, "
                                                  "phone string, preferred_contact string, "
                                                  "message string, status string, "
                                                  "created_at string"),
        "accounts": spark.createDataFrame([], "id long, first_name string, last_name string, "
                                          "email string, phone string, password_hash string, "
                                          "status string, created_at timestamp"),
        "account_roles": spark.createDataFrame([(1, 5)], "user_id long, role_id long"),
    }
    got = {(r["table_name"], r["rule"]): r["violations"]
           for r in T.check_constraints(tables).collect()}
    assert got == {
        ("agencies", "primary_key:id"): 2,
        ("agencies", "unique:name"): 2,
        ("network_sites", "check:site_type"): 1,
        ("network_sites", "foreign_key:agency_id"): 1,
        ("listing_media", "one_primary:property_id"): 2,
        ("listing_media", "foreign_key:property_id"): 2,
        ("account_roles", "foreign_key:user_id"): 1,
        ("account_roles", "foreign_key:role_id"): 1,
    }


def test_cascade_delete_listings_law(spark, data_root):
    from hestia.sources.tables import read_tables
    lst, media, metrics, reqs = read_tables(spark, f"{data_root}/sf0.01", "listings",
                                            "listing_media", "listing_metrics",
                                            "contact_requests")
    report, nl, nm, nk = T.cascade_delete_listings(lst, media, metrics, reqs)
    gone = {r["property_id"] for r in report.filter("deleted").collect()}
    assert gone
    assert not gone & {r["id"] for r in nl.select("id").collect()}
    assert not gone & {r["property_id"] for r in nm.select("property_id").collect()}
    assert not gone & {r["property_id"] for r in nk.select("property_id").collect()}
    removed = report.agg({"media_removed": "sum"}).first()[0]
    assert media.count() - nm.count() == removed
