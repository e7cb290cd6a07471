"""Exact medians of groups of any size.

Spark's own exact median keeps every value of a group in one task. Here only
groups with a bounded number of rows are left to it. In the others the two
middle values are found by narrowing: each pass counts the values in equal bins
between the lowest and the highest that are still possible, and goes on inside
the bin that holds the middle. Counts are combined before they are shuffled, so
no task ever holds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.sources.storage import checkpointed

SMALL = 1 << 16
BIG_GROUPS = 10_000
BINS = 256


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The keys, `count` and exact `median` of a numeric column per group.

    With an even number of values it is the mean of the two middle ones. NULL and
    non-finite values don't count; a group without others gives no row.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("v")).where("abs(v) < double('Infinity')")
    sizes = checkpointed(rows.groupBy(*keys).agg(F.count("*").alias("count"), F.min("v").alias("low"), F.max("v").alias("high")))
    total = sizes.agg(F.sum("count")).first()[0] or 0
    # At most BIG_GROUPS groups can be above this size, so they fit a broadcast.
    large = F.col("count") > max(SMALL, total // BIG_GROUPS)
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    small = (rows.alias("r").join(F.broadcast(sizes.where(large)).alias("g"), same, "left_anti")
             .groupBy(*keys).agg(F.count("*").alias("count"), F.median("v").alias("median")))
    if not sizes.where(large).limit(1).count():
        return small

    # first, last: ranks of the two middle values among those from low to high.
    state = sizes.where(large).select(*keys, "count", "low", "high", F.expr("(count - 1) div 2").alias("first"), F.expr("count div 2").alias("last"))
    done = None
    while True:
        left = state.where("low < high")
        spread = F.least(F.floor((F.col("r.v") / 2 - F.col("g.low") / 2) / (F.col("g.high") / 2 - F.col("g.low") / 2) * BINS), F.lit(BINS - 1))
        inside = F.col("r.v").between(F.col("g.low"), F.col("g.high"))
        bins = (rows.alias("r").join(F.broadcast(left).alias("g"), [*same, inside])
                .groupBy(*[F.col(f"g.{k}") for k in keys], "g.count", "g.first", "g.last", spread.alias("bin"))
                .agg(F.count("*").alias("held"), F.min("r.v").alias("low"), F.max("r.v").alias("high")))
        before = F.sum("held").over(Window.partitionBy(*keys).orderBy("bin")) - F.col("held")
        # Where the middle values lie in two bins, they are the end of one and the start of the other.
        found = (bins.withColumn("before", before).where("first < before + held and last >= before")
                 .groupBy(*keys, "count").agg(
                     F.min("before").alias("before"), F.count("*").alias("bins"), F.min("first").alias("first"), F.min("last").alias("last"),
                     F.min("low").alias("low"), F.max("high").alias("high"), F.min("high").alias("end"), F.max("low").alias("start")))
        apart = F.col("bins") == 2
        found = checkpointed(found.select(
            *keys, "count", F.when(apart, F.col("end")).otherwise(F.col("low")).alias("low"),
            F.when(apart, F.col("start")).otherwise(F.col("high")).alias("high"),
            (F.col("first") - F.col("before")).alias("first"), (F.col("last") - F.col("before")).alias("last"), apart.alias("settled")))
        settled = F.col("settled") | (F.col("low") == F.col("high"))
        ready = state.where("low = high").select(*keys, "count", "low", "high").unionByName(found.where(settled).select(*keys, "count", "low", "high"))
        done = ready if done is None else done.unionByName(ready)
        state = found.where(~settled).drop("settled")
        if not state.limit(1).count():
            return small.unionByName(done.select(*keys, "count", (F.col("low") / 2 + F.col("high") / 2).alias("median")))
