"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of at most about a million slots. Slot i belongs to the source
whose share of the unit interval holds the fractional part of i times the golden
ratio, so every stretch of the mix is close to the weights. Each source's
texts are shuffled and laid end to end, starting over when the source is used
up, until its target is reached to the word. These words are cut into as many
equal blocks as the source has slots, and its nth slot takes the texts that
start in its nth block. Only Spark's own expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.llm.text_columns import split_words, word_count
from hestia.sources.storage import checkpointed

GOLDEN = (math.sqrt(5) - 1) / 2
MOST_REPEATS = 3
SLOTS = 1 << 20
CELLS = 4096
LANES = 1024
LANE_SLOTS = 1 << 13
BEFORE = (Window.unboundedPreceding, -1)
ADDED = ("size", "source_size", "target", "taken", "slots")


def source_targets(sizes: DataFrame, weights: list[int]) -> DataFrame:
    """Words that the mix takes of each source; columns source, source_size, target, weight.

    Sources in order of their name (null last) get `weights` in turn and
    share the size of the whole input by weight. No target exceeds three
    times its source; what is cut off goes to the others by weight. The
    level at which this settles is found by ordering sources by size per
    weight: all up to some place are at their limit, the rest share evenly.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    limit = F.col("source_size") * MOST_REPEATS
    ranked = (total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1))
              .withColumn("held", F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(every) - F.col("held")) / F.col("open"))
              .withColumn("full", F.col("level") * F.col("weight") >= limit))
    share = F.min(F.when(~F.col("full"), F.struct("held", "level"))).over(every)["level"]
    return ranked.select("source", "source_size", "weight",
                         F.when(F.col("full"), limit).otherwise(share * F.col("weight")).cast("double").alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """The mix's slots: slot, source and how many `words` it holds."""
    spark = targets.sparkSession
    up_to = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, 0)
    laned = targets.where("target > 0").withColumn("lane", F.struct(F.col("source").isNull(), "source"))
    whole = F.sum("target").over(Window.partitionBy())
    bounds = laned.select("source", "target", (F.sum("target").over(up_to) / whole).alias("to"), whole.alias("whole"))
    bounds = checkpointed(bounds.withColumn("from", F.col("to") - F.col("target") / F.col("whole")))
    words = bounds.agg(F.max("whole")).first()[0] or 0
    cells = bounds.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("to") * CELLS), F.lit(CELLS - 1)))))
    size = math.ceil(words / SLOTS)
    place = F.col("slot") * GOLDEN
    points = spark.range(math.ceil(words / size) if size else 0).withColumnRenamed("id", "slot").withColumn("at", place - F.floor(place))
    return (points.withColumn("cell", F.floor(F.col("at") * CELLS)).join(cells, "cell")
            .where((F.col("at") >= F.col("from")) & (F.col("at") < F.col("to")))
            .select("slot", "source", F.lit(size).cast("long").alias("words")))


def ranked_slots(slots: DataFrame) -> DataFrame:
    """The slots of `schedule` with `nth`, their place among those of their source, from 0."""
    laned = checkpointed(slots.select("slot", "source", F.floor(F.col("slot") / LANE_SLOTS).alias("lane")))
    starts = laned.groupBy(F.col("source").alias("of"), F.col("lane").alias("in")).count().select(
        "of", "in", F.coalesce(F.sum("count").over(Window.partitionBy("of").orderBy("in").rowsBetween(*BEFORE)), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "lane").orderBy("slot")
    return (laned.withColumn("nth", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("in")))
            .select("slot", "source", (F.col("start") + F.col("nth")).alias("nth")))


def mix(texts: DataFrame, weights: list[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add size, source_size, target, taken and slots to each text of column `source`.

    `taken` counts the words that the mix takes of a text, repeats included,
    at most three times its size; those of a source add up to its rounded target.
    `slots` has the slot of each of the text's copies, null for those not taken.
    The shuffle depends on key and text alone,
    so a rerun takes the same words. Null sources form one source, a null text
    has size 0, and equal rows are laid side by side.
    """
    # The row's own columns are packed, so that their names can't meet those used here.
    columns = [c for c in texts.columns if c not in ADDED]
    sized = (texts.select(F.struct(*columns).alias("row"), F.col("source"), word_count(F.col(text)).alias("size"), F.xxhash64(key, text).alias("order"))
             .withColumn("lane", F.pmod("order", F.lit(LANES))))
    lanes = checkpointed(sized.groupBy("source", "lane").agg(F.sum("size").alias("size")))
    targets = checkpointed(source_targets(lanes, weights))
    starts = lanes.select(F.col("source").alias("of"), F.col("lane").alias("in"), F.coalesce(
        F.sum("size").over(Window.partitionBy("source").orderBy("lane").rowsBetween(*BEFORE)), F.lit(0)).alias("start"))
    slots = checkpointed(ranked_slots(schedule(targets)))
    last = slots.agg(F.max("slot")).first()[0] or 0
    turns = slots.groupBy(F.col("source").alias("by")).count()
    ends = targets.join(turns, F.col("by").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("from"), "source_size", "target", F.coalesce("count", F.lit(0)).alias("turns"),
        F.least(F.round("target").cast("long"), F.col("source_size") * MOST_REPEATS).alias("words"))
    # Sources are numbered, so that one number names a slot by its source and place.
    ends = checkpointed(ends.withColumn("number", F.row_number().over(Window.orderBy("from")).cast("long")))
    named = slots.join(F.broadcast(ends.select("from", "number")), F.col("source").eqNullSafe(F.col("from"))).select(
        (F.col("number") * 2 * SLOTS + F.col("nth")).alias("name"), "slot")
    plan = starts.join(ends, F.col("of").eqNullSafe(F.col("from")))
    inside = Window.partitionBy("source", "lane").orderBy("order").rowsBetween(*BEFORE)
    begin = F.col("start") + F.col("within")
    rest = F.when(F.col("source_size") > 0, F.col("words") % F.col("source_size")).otherwise(0)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.least(rest - begin, F.col("size")), F.lit(0))
    placed = (sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("in")))
              .withColumn("taken", (rounds * F.col("size") + part).cast("long")))
    found = []
    for copy in range(MOST_REPEATS):
        at = begin + copy * F.col("source_size")
        block = F.when((F.col("size") > 0) & (at < F.col("words")), F.floor(at * F.col("turns") / F.col("words")))
        named_here = named.select(F.col("name").alias(f"name_{copy}"), F.col("slot").alias(f"slot_{copy}"))
        placed = placed.join(F.broadcast(named_here), F.col("number") * 2 * SLOTS + block == F.col(f"name_{copy}"), "left")
        # Texts of a source too small for a slot are spread evenly over those of the others.
        spread = F.when((F.col("size") > 0) & (at < F.col("words")), F.floor(at * (last + 1) / F.col("words")))
        found.append(F.coalesce(f"slot_{copy}", spread))
    return placed.select("row.*", "size", "source_size", "target", "taken", F.array(*found).alias("slots"))


def repeated(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The texts of a mix: each as often as `taken` holds its size.

    What is left over gives one more row with that many of its first words,
    joined by single spaces. Texts without a taken word are left out. Ordered by
    `slot`, every stretch of the rows is close to the weights.
    """
    columns = [c for c in mixed.columns if c not in ADDED]
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    cut = F.array_join(F.slice(split_words(F.col(text)), 1, (F.col("taken") % F.col("size")).cast("int")), " ")
    return (mixed.where("taken > 0").withColumn("copy", F.explode(copies))
            .withColumn(text, F.when(F.col("copy") * F.col("size") > F.col("taken"), cut).otherwise(F.col(text)))
            .select(*columns, F.element_at("slots", F.col("copy").cast("int")).alias("slot")))
