"""Removing lines that many documents hold, such as licence notes and menus.

Lines are exploded with their place and hashed in normalised form. Each hash
counts its distinct documents; a hash over the limit drops its lines from all
documents but one, and every text is put together again by position. Only
built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.sources.storage import stored

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No more than this many lines can each hold this share of all places where common lines stand.
COMMONEST = 10_000
LAST = 2**63 - 1


def drop_common_lines(texts: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_documents: int = 5) -> DataFrame:
    """Each text without the lines that at least `min_documents` documents hold.

    A line's key is the line without white space at its ends, with A-Z in lower
    case; keys shorter than `min_chars` are never dropped. The document with the
    largest id keeps a common line. Returns the id, n_lines, n_dropped and `kept`,
    the other lines joined by line feeds.

    A null or empty text is one empty line. Rows with the same id count as one
    document, and so do all rows without an id, which is larger than all others.
    Other columns are left out, whatever their names. An empty table gives no rows.
    Long texts take time and memory in proportion to their length.
    """
    documents = texts.select(F.coalesce(F.col(id), F.lit(LAST)).alias("document"), F.xxhash64(text).alias("text_key"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = F.translate(F.btrim("line", F.lit(WHITE)), UPPER, LOWER)
    # Two hashes make 128 bits, so that no two different lines of a large corpus meet.
    hashes = F.when(F.length("key") >= min_chars, F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))
    lines = stored(documents.select("document", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
                   .where(F.length("line") >= min_chars).select("document", "text_key", "place", key.alias("key"))
                   .select("document", "text_key", "place", hashes.alias("hash"))
                   .select("document", "text_key", "place", "hash.a", "hash.b").where("a is not null"), "line_dedup")
    common = stored(lines.groupBy("a", "b").agg(F.count_distinct("document").alias("documents"), F.max("document").alias("keeper"))
                    .where(F.col("documents") >= min_documents), "line_dedup")

    # A line in a large share of all texts would pile up in one task of a join, but there are few such lines.
    places = common.agg(F.sum("documents")).first()[0] or 0
    often = F.col("documents") * COMMONEST > places
    hot = F.broadcast(common.where(often).select("a", "b", "keeper"))
    rest = lines.join(F.broadcast(common.where(often).select("a", "b")), ["a", "b"], "left_anti")
    dropped = (lines.join(hot, ["a", "b"]).unionByName(rest.join(common.where(~often).select("a", "b", "keeper"), ["a", "b"]))
               .where(F.col("document") < F.col("keeper"))
               .groupBy(F.col("document").alias("of"), F.col("text_key").alias("of_text")).agg(F.collect_set("place").alias("dropped")))

    def assemble(lines):
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("dropped", F.array().cast("array<int>")))
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(places)).cast("long").alias("n_dropped"),
                        F.array_join(F.transform(places, lambda p: F.get(lines, p)), "\n").alias("kept"))

    # The lambda binds the split text once; written in place, it would be split again for every line.
    whole = F.transform(F.array(F.split("text", "\n")), assemble)[0]
    return (documents.join(dropped, (F.col("document") == F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
            .select(F.nullif("document", F.lit(LAST)).alias(id), whole.alias("whole")).select(id, "whole.*"))
