"""Plan checks: batch jobs stay in built-in expressions and prune scans."""

from __future__ import annotations

import pytest

from hestia.plans import jobs

BATCH = ["search_listings", "answer_search_requests", "city_hotspots", "latest_requests",
         "recently_viewed", "client_dashboard", "request_feed", "listing_feed",
         "ingest_images", "parse_payloads", "latest_requests_per_client"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(jobs.portfolio_summary(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<price:bigint,surface_m2:bigint,status:string>" in text \
        or "struct<status:string,price:bigint,surface_m2:bigint>" in text


def test_price_bound_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.filter_listings(spark, f"{data_root}/sf0.001"))
    assert "LessThanOrEqual(price,650000)" in text


@pytest.mark.parametrize("job, joins", [(jobs.latest_requests, 0), (jobs.search_listings, 1)])
def test_labels_are_joined_to_the_page_only(spark, data_root, job, joins):
    """Below the cut to one page stands no join, or only that with the interest score."""
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("GlobalLimit")
    assert "Join" in above and below.partition("Relation")[0].count("Join") == joins
