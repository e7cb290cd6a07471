"""Streaming jobs run to completion over what the feed holds now.

Each call starts the stream with ``availableNow``, waits for it, and returns the
accumulated result. State, progress and outputs live in one folder per job and feed
under the session's shared checkpoint folder, so the next call resumes where the
last one stopped, whether it ended or failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.sources.storage import job_dir
from hestia.sources.tables import read_tables
from hestia.streaming.leads import ingested_leads, start_lead_ingestion
from hestia.streaming.views import current_recent_views, start_recent_views


def _work_dir(spark: SparkSession, job: str, feed: str) -> str:
    """The job's folder for a feed; a feed whose oldest file is another one is another feed."""
    files = spark.read.format("binaryFile").load(feed)
    return job_dir(spark, job, f"{feed} {files.agg(F.min('modificationTime')).first()[0]}")


def stream_contact_requests(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Lead ingestion over the API feed read as a stream."""
    listings, requests = read_tables(spark, base, "listings", "contact_requests")
    id_base = requests.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    feed = f"{base}/api_payloads.parquet"
    work = work or _work_dir(spark, "stream_contact_requests", feed)
    start_lead_ingestion(spark, feed, listings, id_base, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return ingested_leads(spark, f"{work}/out")


def stream_recently_viewed(spark: SparkSession, base: str, k: int = 6, work: str | None = None) -> DataFrame:
    """Recently viewed listings per visitor kept from the view stream."""
    listings, agencies = read_tables(spark, base, "listings", "agencies")
    feed = f"{base}/listing_views.parquet"
    work = work or _work_dir(spark, "stream_recently_viewed", feed)
    start_recent_views(spark, feed, listings, f"{work}/out", f"{work}/checkpoint", k=k).awaitTermination()
    return current_recent_views(spark, f"{work}/out", listings, agencies, k)
