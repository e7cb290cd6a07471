"""Jobs of this package over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.lexical_search import rank_texts
from hestia.llm.line_dedup import drop_common_lines
from hestia.llm.mixing import mix
from hestia.llm.page_text import extract_text
from hestia.llm.personal_data import BASE, find_personal_data
from hestia.llm.piece_encoding import encode_texts, read_model
from hestia.llm.quality_grade import GradeModel, fit_grades, grade_texts
from hestia.llm.quality_rules import MOST_ROWS, first_rule, learn_rules, text_statistics
from hestia.llm.set_join import similar_texts
from hestia.llm.substring_dedup import remove_repeats
from hestia.llm.top_k import nearest
from hestia.llm.toxicity import learn_examples, score_texts
from hestia.llm.whitening import whiten


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-scoring neighbours of every hundredth vector."""
    vectors = _read(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def token_digests(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the ids and of the decoded text of every document."""
    model = read_model(f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode_texts(_read(spark, base, "documents").select("doc_id", "text"), model, decoded="text").select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(_read(spark, base, "documents").select("doc_id", "text")).select("doc_id", "spans")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base_spans = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base_spans), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of every document."""
    documents = _read(spark, base, "documents").select("doc_id", "source", "text")
    return mix(documents, [1, 2, 3]).select("doc_id", "size", "source_size", "target", "taken", "slots")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether fixed and learned rules keep it."""
    documents = _read(spark, base, "documents").select("doc_id", "text")
    labels = _read(spark, base, "labels").where("quality is not null").select("doc_id", (1 - F.col("quality")).alias("bad"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(MOST_ROWS)
    rules = learn_rules(text_statistics(documents.join(F.broadcast(chosen), "doc_id")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & first_rule(rules).isNull()).alias("kept"), first_rule(rules).alias("rule"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stand in a passage of an earlier one, and a digest of the rest."""
    return remove_repeats(_read(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    documents, labels = _read(spark, base, "documents"), _read(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    examples = learn_examples(documents, labels.where(~held_out))
    return score_texts(documents.select("doc_id", "text"), examples).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def graded(documents: DataFrame, labels: DataFrame) -> GradeModel:
    """A model of three grades: poor, well written but toxic, well written and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    return fit_grades(documents, labels.select("doc_id", grade.alias("grade")))


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document, its probability of being well written, and whether it is kept."""
    documents = _read(spark, base, "documents")
    model = graded(documents, _read(spark, base, "labels"))
    return grade_texts(documents.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "tail", (F.col("tail") >= 0.5).alias("kept"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_read(spark, base, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return similar_texts(_read(spark, base, "documents"))


def ranked_texts(spark: SparkSession, base: str) -> DataFrame:
    """The fifty documents that score highest for each benchmark item, to find leaked test items."""
    return rank_texts(_read(spark, base, "documents"), _read(spark, base, "benchmark"), 50)


def common_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of every document are boilerplate shared by five documents or more, and a digest of the rest."""
    return drop_common_lines(_read(spark, base, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the four leading principal components, scaled to variance 1."""
    return whiten(_read(spark, base, "embeddings"))
