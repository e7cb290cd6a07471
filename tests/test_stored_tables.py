"""Jobs write what they promise, all of it or nothing, and the same when run again."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hestia.plans import jobs, streams
from hestia.sources.schemas import TABLES
from hestia.sources.storage import commit_tables, committed, job_dir
from hestia.sources.tables import SchemaMismatch, load_table, read_tables
from tests.conftest import rows_of

# Job, and the tables it writes beside its result.
WRITES = {
    "ingest_contact_requests": ["contact_requests", "rejected"], "import_registrations": ["accounts", "account_roles", "rejected"],
    "upsert_accounts": ["accounts"], "assign_roles": ["account_roles"], "apply_listing_patches": ["listings", "rejected"],
    "replace_primary_media": ["listing_media"], "append_new_requests": ["contact_requests", "rejected"],
    "load_agencies": ["agencies", "rejected"], "load_listings": ["listings", "rejected", "unknown_agencies"],
    "load_listing_media": ["listing_media", "rejected"], "load_sales_history": ["sales_history", "rejected"],
    "cascade_delete_agencies": ["agencies", "network_sites"], "cascade_delete_listings": ["listings", "listing_media", "listing_metrics"],
    "answer_lead_queries": ["rejected"], "load_domain_tables": ["agencies", "api_payloads"],
    "import_partner_listings": ["listings", "listing_metrics", "rejected"],
    "replay_api_feed": ["listings", "contact_requests", "accounts", "account_roles", "rejected"],
}


@pytest.mark.parametrize("name", sorted(WRITES))
def test_a_second_run_adds_and_loses_nothing(spark, data_root, tmp_path, name):
    base, target = f"{data_root}/sf0.001", str(tmp_path)
    results = []
    for _ in range(2):
        result = rows_of(getattr(jobs, name)(spark, base, target=target))
        results.append((result, *(rows_of(committed(spark, target, table)) for table in WRITES[name])))
    assert results[0] == results[1]


def test_loads_keep_or_reject_every_row(spark, data_root, tmp_path):
    for name, table in (("load_sales_history", "sales_history"), ("load_listings", "listings"), ("append_new_requests", "contact_requests")):
        base, target = f"{data_root}/sf0.01", f"{tmp_path}/{name}"
        kept = getattr(jobs, name)(spark, base, target=target).count()
        assert kept == committed(spark, target, table).count()
        assert kept + committed(spark, target, "rejected").count() == read_tables(spark, base, table)[0].count()


@pytest.mark.parametrize("name", ["listing_feed", "request_feed", "sales_feed", "catalogue_feed"])
def test_feeds_are_json_lines_with_null_fields(spark, data_root, tmp_path, name):
    feed = getattr(jobs, name)(spark, f"{data_root}/sf0.001", target=str(tmp_path))
    lines = [json.loads(line) for folder, _, files in os.walk(tmp_path / "cards") for f in files if f.endswith(".json")
             for line in open(f"{folder}/{f}", encoding="utf-8")]
    assert len(lines) == feed.count() and all(list(line) == feed.columns for line in lines)


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(3)
    commit_tables(spark, root, {"a": rows, "b": rows})
    broken = rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        commit_tables(spark, root, {"a": spark.range(9), "b": broken}, append={"c": rows})
    assert [committed(spark, root, t) and committed(spark, root, t).count() for t in "abc"] == [3, 3, None]
    commit_tables(spark, root, {"a": committed(spark, root, "a").where("id > 0")}, append={"b": rows, "c": rows})
    assert [committed(spark, root, t).count() for t in "abc"] == [2, 6, 3]


def test_a_log_that_cannot_be_read_is_no_empty_store(spark, tmp_path):
    commit_tables(spark, str(tmp_path), {"a": spark.range(3)})
    for folder, _, files in os.walk(tmp_path / "_commits"):
        for f in files:
            if f.endswith(".parquet"):
                with open(f"{folder}/{f}", "wb") as file:
                    file.write(b"damaged for this test")
                if os.path.exists(f"{folder}/.{f}.crc"):
                    os.remove(f"{folder}/.{f}.crc")
    with pytest.raises(Exception):
        committed(spark, str(tmp_path), "a").count()


def test_listings_with_unknown_agencies(spark, data_root, tmp_path):
    from hestia.operators.maintenance import ForeignKeyViolation

    base, target = f"{data_root}/sf0.01", str(tmp_path)
    known = {r["id"] for r in read_tables(spark, base, "agencies")[0].collect()}
    wrong = {r["id"]: r["agency_id"] for r in read_tables(spark, base, "listings")[0].collect() if r["agency_id"] not in known | {None}}
    loaded = {r["id"]: r["agency_id"] for r in jobs.load_listings(spark, base, target=target).collect()}
    assert wrong and all(loaded[i] is None for i in wrong)
    assert {r["id"]: r["agency_id"] for r in committed(spark, target, "unknown_agencies").collect()} == wrong
    with pytest.raises(ForeignKeyViolation):
        jobs.load_listings(spark, base, target=f"{target}/strict", strict=True)
    assert committed(spark, f"{target}/strict", "listings") is None


def test_replayed_outcomes_agree_with_each_route(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    outcomes = {r["seq"]: r for r in jobs.replay_api_feed(spark, base, target=str(tmp_path)).collect()}
    assert set(outcomes) == {r["seq"] for r in read_tables(spark, base, "api_payloads")[0].select("seq").collect()}
    for name, route, id in (("ingest_contact_requests", "lead", "id"), ("import_registrations", "registration", "user_id")):
        alone = {r["seq"]: (r[id], r["reject_reason"]) for r in getattr(jobs, name)(spark, base, target=f"{tmp_path}/{name}").collect()}
        assert {s: (r["record_id"], r["reject_reason"]) for s, r in outcomes.items() if r["route"] == route} == alone
    for name, route in (("normalize_searches", "listing_search"), ("lead_queries", "lead_list")):
        alone = {r["seq"]: r["reject_reason"] for r in getattr(jobs, name)(spark, base).collect()}
        assert {s: r["reject_reason"] for s, r in outcomes.items() if r["route"] == route} == alone
    edited = {r["id"] for r in jobs.apply_listing_patches(spark, base, target=f"{tmp_path}/edits").collect()}
    assert {r["record_id"] for r in outcomes.values() if r["route"] == "listing_edit" and r["reject_reason"] is None} == edited


def test_text_tables_are_matched_by_column_name(spark, tmp_path):
    names = TABLES["account_roles"].column_names
    rows = spark.createDataFrame([(2, 7), (3, 8)], "role_id long, user_id long")
    rows.write.option("header", True).csv(f"{tmp_path}/roles.csv")
    assert rows_of(load_table(spark, "account_roles", f"{tmp_path}/roles.csv", "csv", strict=True)) == [(7, 2), (8, 3)]
    for fmt in ("csv", "json"):
        rows.drop("role_id").write.option("header", True).format(fmt).save(f"{tmp_path}/short.{fmt}")
        with pytest.raises(SchemaMismatch, match="role_id"):
            load_table(spark, "account_roles", f"{tmp_path}/short.{fmt}", fmt, strict=True)
    assert names == ["user_id", "role_id"]


def test_registered_streams_resume(spark, data_root):
    base = f"{data_root}/sf0.001"
    for job in (streams.stream_contact_requests, streams.stream_recently_viewed):
        assert rows_of(job(spark, base)) == rows_of(job(spark, base))
    assert job_dir(spark, "a", base) == job_dir(spark, "a", base) != job_dir(spark, "b", base)
