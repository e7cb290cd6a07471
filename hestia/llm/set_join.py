"""Near-duplicate texts: an exact Jaccard join on sets of word shingles.

Shingles are dealt by hash into slightly more parts than two similar sets can
differ in, so similar sets agree on some whole parts: their hashes are common
signatures. A set with fewer signatures in common with others than similar sets
must have is alone; the others leave that many of their commonest ones out, so
a passage that many texts quote doesn't tie them together. Sets chained by
what is left form a family. In a family each set is
kept as its difference from one member, the pivot, and two sets' overlap
follows from their differences. A set similar to the pivot is answered by
that; the others look up the family's differences in an index whose lists are
ordered by set size, and skip the stretches whose sizes rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.llm.components import components
from hestia.llm.words import mix, runs_of, sliced, words_of
from hestia.sources.storage import checkpointed

GROWTH = 1.5
ROWS = 2048
FAR_ROWS = 512
LAST = 2**63 - 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted in each, and the offsets of the texts."""
    words = words_of(column)
    hashes, owner = words.hashes(LOWER[words.data]), words.text
    runs = runs_of(hashes, size)
    whole = owner[: len(runs)] == owner[size - 1 : size - 1 + len(runs)]
    runs, owner = runs[whole], owner[: len(runs)][whole]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        one = [runs_of(hashes[words.first[i] : words.first[i + 1]], int(count[i]))[0] + np.uint64(count[i]) for i in short]
        at = np.searchsorted(owner, short)
        runs, owner = np.insert(runs, at, one), np.insert(owner, at, short)
    # The runs lie text by text, so each text's are sorted apart: far cheaper than one sort by text and run.
    ends = np.cumsum(np.bincount(owner, minlength=len(column)))
    for start, end in zip(np.append(0, ends[:-1]), ends):
        runs[start:end].sort()
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    return runs[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(column))))


def _size_classes(similarity: int) -> np.ndarray:
    """Lower bounds of size classes; smaller sets are similar only to equal ones."""
    bounds = [-(-similarity // (100 - similarity))]
    while bounds[-1] < 2**40:
        bounds.append(int(bounds[-1] * GROWTH) + 1)
    return np.array(bounds)


def _signatures(runs: np.ndarray, offsets: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, whose they are, and how many of them each set shares with any similar one at least."""
    bounds, sizes, found = _size_classes(similarity), np.diff(offsets), []
    need = np.full(len(sizes), LAST)
    least = 3 if similarity >= 90 else 1
    upper = np.searchsorted(bounds, sizes, "right") - 1
    # A set is looked for in its own class and in that of the smallest set similar to it.
    lower = np.searchsorted(bounds, -(-sizes * similarity // 100), "right") - 1
    for kind, rows in ((upper, upper >= 0), (lower, (lower >= 0) & (lower != upper))):
        differ = (bounds[kind + 1] - 1) * (100 - similarity) // similarity
        parts = np.where(rows, differ + 2 + differ // (12 if least > 1 else 2), 0)
        starts = np.cumsum(parts) - parts
        total = int(parts.sum())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        held = rows[owner]
        part = (runs[held] >> np.uint64(32)).astype(np.int64) * parts[owner[held]] >> 32
        at = starts[owner[held]] + part
        count = np.bincount(at, minlength=total)
        sums = np.zeros(total, np.uint64)
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
        if len(heads):
            sums[at[heads]] = np.add.reduceat(mix(runs[held]), heads)
        whose = np.repeat(np.arange(len(sizes)), parts)
        weak = count < least
        # Parts with few shingles say little; they count only where too few others are left.
        agreed = parts - differ - np.bincount(whose[weak], minlength=len(sizes))
        used = ~weak | (agreed <= 0)[whose]
        need = np.where(rows, np.minimum(need, np.maximum(agreed, 1)), need)
        place = np.arange(total) - starts[whose]
        found.append((mix(sums + mix((kind[whose] * 2**32 + place).astype(np.uint64)))[used], whose[used]))
    return *(np.concatenate(x) for x in zip(*found)), need


def _similar(a: np.ndarray, b: np.ndarray, differ: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets of sizes a and b that differ in so many shingles are similar enough."""
    return 100 * (a + b - differ) >= similarity * (a + b + differ)


def _links(keys: np.ndarray, sizes: np.ndarray, far: np.ndarray, diffs: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join what the far sets are similar to, as a forest; the others come last."""
    order = np.argsort(sizes, kind="stable")
    keys, sizes, far, diffs = keys[order], sizes[order], far[order], [diffs[i] for i in order]
    length = np.array([len(d) for d in diffs])
    shingle, rank = np.concatenate(diffs), np.repeat(np.arange(len(keys)), length)
    listed = np.lexsort((rank, shingle))
    shingle, rank = shingle[listed], rank[listed]
    names, heads = np.unique(shingle, return_index=True)
    place = np.searchsorted(names, shingle) * len(keys) + rank
    asked = np.flatnonzero(far)
    label = np.arange(len(keys))
    near = []
    for f in asked:
        low, high = np.searchsorted(sizes, [-(-sizes[f] * similarity // 100), sizes[f] * 100 // similarity + 1])
        lists = np.searchsorted(names, diffs[f]) * len(keys)
        start, end = np.searchsorted(place, lists + low), np.searchsorted(place, lists + high)
        count = end - start
        ends = np.cumsum(count)
        hits = rank[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)]
        shared = np.bincount(hits, minlength=len(keys))[low:high]
        differ = length[f] + length[low:high] - 2 * shared
        near.append(low + np.flatnonzero(_similar(sizes[f], sizes[low:high], differ, similarity)))
    changed = True
    while changed:
        changed = False
        for found in near:
            least = label[found].min()
            if (label[found] != least).any():
                label[found], changed = least, True
    return [(int(keys[i]), int(keys[label[i]])) for i in np.flatnonzero(label != np.arange(len(keys)))]


def _shared_marks(sets: DataFrame) -> DataFrame:
    """The signatures that each set (`of`) has in common with other sets, rarest first.

    Most signatures belong to one set alone; they are dropped where they are counted.
    Rows of equal sets each add to a signature's count. That is no harm, as the count
    only has to rank a signature alike for all sets.
    """
    alike = Window.partitionBy("mark")
    several = F.min("key").over(alike) < F.max("key").over(alike)
    return (sets.select("key", F.explode("marks").alias("mark")).where("mark is not null and key is not null")
            .select("key", "mark", F.count("*").over(alike).alias("sets"), several.alias("several")).where("several")
            .groupBy(F.col("key").alias("of")).agg(F.sort_array(F.collect_set(F.struct("sets", "mark"))).alias("shared")))


def similar_texts(texts: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, similarity: int = 90) -> DataFrame:
    """The id, n_shingles and component_id of every text.

    Texts are linked if the Jaccard similarity of their sets of distinct word
    shingles, A-Z in lower case, is at least `similarity` per cent. A text with
    fewer words than a shingle has them all as its one shingle; one without words
    has none and is linked with nothing. component_id is the smallest id that
    can be reached by links. Null ids count as larger than all others.
    """
    documents = texts.select(F.coalesce(F.col(id), F.lit(LAST)).alias("document"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                runs, offsets = _sets(part.column("text"), shingle)
                total = np.append(np.uint64(0), np.cumsum(mix(runs ^ np.uint64(0x5851F42D4C957F2D))))
                key = mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
                marks, owner, need = _signatures(runs, offsets, similarity)
                # Of equal sets in a slice, one carries the signatures.
                first = np.zeros(part.num_rows, bool)
                first[np.unique(key, return_index=True)[1]] = True
                marks, owner = marks[first[owner]], owner[first[owner]]
                order = np.argsort(owner, kind="stable")
                cut = np.append(0, np.cumsum(np.bincount(owner, minlength=part.num_rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), part.column("text_key"), pa.array(np.diff(offsets)), pa.array(key.view(np.int64)), pa.array(need),
                     pa.ListArray.from_arrays(pa.array(cut), pa.array(marks[order].view(np.int64)))],
                    names=["document", "text_key", "size", "key", "need", "marks"])

    sets = checkpointed(documents.mapInArrow(describe, "document long, text_key long, size long, key long, need long, marks array<long>"))
    # Ids may be missing or repeated, so a set's text is known by its id and hash together.
    distinct = sets.where("size > 0").groupBy("key").agg(
        F.min("document").alias("first"), F.min_by("text_key", "document").alias("first_text"), F.first("size").alias("size"), F.first("need").alias("need"))
    shared = _shared_marks(sets)
    rare = F.slice("shared", F.lit(1), (F.size("shared") - F.col("need") + 1).cast("int"))
    kept = (distinct.join(shared, F.col("key") == F.col("of")).where(F.size("shared") >= F.col("need"))
            .select("key", F.explode(rare["mark"]).alias("mark")).repartition("mark"))
    heads = kept.groupBy(F.col("mark").alias("found")).agg(F.min("key").alias("u"))
    families = components(kept.join(heads, F.col("mark") == F.col("found")).select("u", F.col("key").alias("v")))
    members = families.join(distinct, F.col("node") == F.col("key")).select("key", F.col("component").alias("family"), "first", "first_text", "size")
    own = documents.join(members, (F.col("document") == F.col("first")) & (F.col("text_key") == F.col("first_text"))).dropDuplicates(["key"]).select("key", "family", "size", "text")
    own = checkpointed(own)
    pivots = own.where("key = family").select(F.col("key").alias("pivot"), F.col("text").alias("pivot_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                keys = part.column("family").to_numpy()
                names, rows, which = np.unique(keys, return_index=True, return_inverse=True)
                pivot_runs, pivot_offsets = _sets(part.column("pivot_text").take(pa.array(rows)), shingle)
                runs, offsets = _sets(part.column("text"), shingle)
                diffs = [np.setxor1d(runs[a:b], pivot_runs[pivot_offsets[p] : pivot_offsets[p + 1]], assume_unique=True)
                         for a, b, p in zip(offsets[:-1], offsets[1:], which)]
                near = _similar(np.diff(offsets), np.diff(pivot_offsets)[which], np.array([len(d) for d in diffs]), similarity)
                yield pa.RecordBatch.from_arrays(
                    [part.column("family"), part.column("key"), part.column("size"), pa.array(~near),
                     pa.array([d.tobytes() for d in diffs], pa.binary())], names=["family", "key", "size", "far", "diff"])

    compared = checkpointed(own.join(pivots, F.col("family") == F.col("pivot"))
                            .mapInArrow(compare, "family long, key long, size long, far boolean, diff binary"))
    blocks = (compared.groupBy(F.col("family").alias("of")).agg(F.count("*").alias("rows"), F.count_if("far").alias("others"))
              .where("others > 0").select("of", F.ceil(F.col("rows") / ROWS).alias("across"), F.ceil(F.col("others") / FAR_ROWS).alias("down")))
    placed = compared.join(blocks, F.col("family") == F.col("of"))
    column, row = F.pmod(F.xxhash64("key"), "across"), F.pmod(F.xxhash64("key", F.lit(1)), "down")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    tiles = (placed.select("family", "key", "size", F.lit(False).alias("far"), "diff", column.alias("i"), every("down").alias("j"))
             .union(placed.where("far").select("family", "key", "size", "far", "diff", every("across").alias("i"), row.alias("j"))))
    # A set stands twice in a tile if it is both asked and listed; that links it to itself only.
    shards = compared.count() // ROWS + 1
    tiles = tiles.withColumn("tile", F.xxhash64("family", "i", "j")).withColumn(
        "shard", F.when((F.col("i") == 0) & (F.col("j") == 0), F.pmod("tile", F.lit(shards))).otherwise(F.col("tile")))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile, key, size = (table.column(c).to_numpy() for c in ("tile", "key", "size"))
        far = table.column("far").to_numpy()
        diffs = [np.frombuffer(d.as_buffer(), np.uint64) for d in table.column("diff")]
        heads = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        found = [x for a, b in zip(heads, np.append(heads[1:], len(tile))) for x in _links(key[a:b], size[a:b], far[a:b], diffs[a:b], similarity)]
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    links = tiles.select("shard", "tile", "key", "size", "far", "diff").groupBy("shard").applyInArrow(link, "u long, v long")
    linked = components(compared.where("not far").select(F.col("key").alias("u"), F.col("family").alias("v")).union(links))
    labelled = distinct.join(linked, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias("of"), "first", F.coalesce("component", "key").alias("component"))
    least = labelled.groupBy(F.col("component").alias("named")).agg(F.min("first").alias("component_id"))
    answer = labelled.join(least, F.col("component") == F.col("named")).select("of", "component_id")
    return sets.select("document", "size", "key").join(answer, (F.col("key") == F.col("of")) & (F.col("size") > 0), "left").select(
        F.nullif("document", F.lit(LAST)).alias(id), F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "document"), F.lit(LAST)).alias("component_id"))
