"""Per-visitor recently viewed listings kept current from the view stream.

The stored table holds the k newest listings of every owner. A micro-batch is cut to
its own newest k per owner, merged with the stored rows and cut again, all with
built-in functions: a listing outside the newest k of its batch cannot be among
the newest k of all. Spark cuts on the map side too, so a visitor with a large share
of the stream is no burden. Merging the same views twice changes nothing, so
replayed batches, redelivered rows and late ones need no memory of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hestia.operators.history import latest_views, top_recent
from hestia.operators.listings import ranked
from hestia.sources.storage import commit_tables, committed
from hestia.sources.tables import stream_table

NEWEST = ["last_at", "last_seq"]


def merge_recent(latest: DataFrame, stored: DataFrame | None, k: int) -> DataFrame:
    """(owner, property_id, last_at, last_seq): the k newest listings of every owner."""
    if stored is not None:
        latest = (latest.unionByName(stored).groupBy("owner", "property_id").agg(F.max(F.struct(*NEWEST)).alias("last"))
                  .select("owner", "property_id", "last.*"))
    return ranked(latest, [F.desc(c) for c in NEWEST], k, partition=["owner"]).drop("rank")


def start_recent_views(spark: SparkSession, views_path: str, listings: DataFrame, out: str,
                       checkpoint: str, k: int = 6, available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; every micro-batch commits the next table `recent` to ``out``."""
    existing = listings.select(F.col("id").alias("property_id"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_views(batch).join(existing, "property_id", "left_semi")
        commit_tables(spark, out, {"recent": merge_recent(latest, committed(spark, out, "recent"), k)})

    writer = (stream_table(spark, "listing_views", views_path, files_per_batch).writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_recent_views(spark: SparkSession, out: str, listings: DataFrame,
                         agencies: DataFrame, k: int = 6) -> DataFrame:
    """The newest k listings per owner with their current details."""
    recent = committed(spark, out, "recent")
    if recent is None:
        recent = spark.createDataFrame([], "owner string, property_id long, last_at timestamp, last_seq long")
    return top_recent(recent, listings, agencies, k)
