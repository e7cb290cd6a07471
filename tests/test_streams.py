"""Streams equal their batch twins, across several micro-batches and a
restart from the checkpoint, with redelivered rows split between runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hestia.operators import history as H
from hestia.sources.tables import read_tables
from hestia.streaming.views import current_recent_views, start_recent_views
from tests.conftest import rows_of


def _split(df, folder: str, parts: int) -> None:
    # Write each seq range as its own file so the stream sees several batches.
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_recent_views_stream_restart(spark, data_root):
    base = f"{data_root}/sf0.01"
    views, listings, agencies = read_tables(spark, base, "listing_views", "listings", "agencies")
    work = tempfile.mkdtemp(prefix="hestia-views-")
    feed = f"{work}/feed"
    # First run: every other view; then the whole feed again after a
    # restart, so older views arrive late and half the rows are copies.
    _split(views.filter(F.col("seq") % 2 == 0), feed, 2)
    start_recent_views(spark, feed, listings, f"{work}/out", f"{work}/ckpt",
                       files_per_batch=1).awaitTermination()
    _split(views, feed, 3)
    start_recent_views(spark, feed, listings, f"{work}/out", f"{work}/ckpt",
                       files_per_batch=2).awaitTermination()
    want = rows_of(H.recently_viewed(views, listings, agencies))
    got = rows_of(current_recent_views(spark, f"{work}/out", listings, agencies))
    assert got == want
