"""Lead ingestion as a Structured Streaming job over the API feed.

The numbers of all requests seen are kept as merged ranges, which stay few on a
feed that is numbered without gaps, however long it runs. A request whose number
lies in a range is a redelivery. Each micro-batch commits its leads, its rejects and
the next ranges together, so a batch that is run again after a restart finds its own
requests seen and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hestia.operators.ingest import LEAD_OUTPUT, LEAD_PATH, validate_leads
from hestia.sources.storage import commit_tables, committed, stored
from hestia.sources.tables import stream_table

# Ranges end at multiples of this, so that they can be merged and looked up apart.
BLOCK_BITS = 20


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """(block, low, high): ranges of numbers with those that touch or overlap made one."""
    rows = ranges.select(F.shiftright("low", BLOCK_BITS).alias("block"), "low", "high")
    order = Window.partitionBy("block").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("long")
    return (rows.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order))
            .groupBy("block", "island").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("island"))


def unseen(requests: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Requests, one per seq, whose seq lies in none of the ranges."""
    requests = requests.dropDuplicates(["seq"])
    if seen is None:
        return requests
    return requests.join(seen, (F.shiftright("seq", BLOCK_BITS) == F.col("block")) & F.col("seq").between(F.col("low"), F.col("high")), "left_anti")


def start_lead_ingestion(spark: SparkSession, feed_path: str, listings: DataFrame,
                         id_base: int, out: str, checkpoint: str,
                         available_now: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; the tables `leads`, `rejected` and `seen` go to ``out``.

    Accepted leads get id = id_base + 1 + seq: unique, above every stored
    id, and the same on any replay.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        seen = committed(spark, out, "seen")
        fresh = stored(unseen(batch, seen), "lead_stream")
        numbers = fresh.select(F.col("seq").alias("low"), F.col("seq").alias("high"))
        ranges = merge_ranges(numbers if seen is None else seen.select("low", "high").unionByName(numbers))
        leads = fresh.filter((F.col("method") == "POST") & (F.col("path") == LEAD_PATH))
        checked = stored(validate_leads(leads, listings).withColumn(
            "id", F.when(F.col("reject_reason").isNull(), F.lit(id_base + 1) + F.col("seq")).cast("long")).select(*LEAD_OUTPUT), "lead_stream")
        commit_tables(spark, out, {"seen": ranges}, append={
            "leads": checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
            "rejected": checked.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")})

    writer = (stream_table(spark, "api_payloads", feed_path, files_per_batch).writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_leads(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by the stream so far, one per seq, in LEAD_OUTPUT form."""
    return committed(spark, out, "leads").unionByName(committed(spark, out, "rejected"), allowMissingColumns=True).select(*LEAD_OUTPUT)
