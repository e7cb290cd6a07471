"""From raw documents to token ids: select, deduplicate, mask, mix, encode.

Each stage takes (spark, documents, folder of tables) and works on all that
the stage before it kept. `run` writes every stage's result as Parquet in the
shared folder before the next one reads it, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.mixing import mix, repeated
from hestia.llm.personal_data import find_personal_data, mask_personal_data
from hestia.llm.piece_encoding import encode_texts, read_model
from hestia.llm.quality_grade import grade_texts
from hestia.llm.queries import graded
from hestia.llm.set_join import similar_texts
from hestia.sources.storage import run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_quality(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely well written than not, judged from graded examples."""
    model = graded(documents, spark.read.parquet(f"{base}/labels.parquet"))
    return grade_texts(documents.select(*COLUMNS), model).where("tail >= 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts are near copies if their sets of five-word shingles are 80% alike. Of
    equal rows one stays; documents without an id are only dropped for one with an id.
    """
    groups = similar_texts(documents, shingle=5, similarity=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return (documents.select(*COLUMNS).join(first, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
            .withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"]).select(*COLUMNS))


def mask_people(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return mask_personal_data(find_personal_data(documents.select(*COLUMNS))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources, weighted 1, 2 and 3 in turn, takes them, in the order of the mix."""
    mixed = repeated(mix(documents.select(*COLUMNS), [1, 2, 3])).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*COLUMNS, "slot").orderBy("slot")


def encode_documents(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers, with its slot in the mix."""
    model = read_model(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode_texts(documents.select("doc_id", "source", "text", "slot"), model).select("doc_id", "source", "n_tokens", "ids", "slot")


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_people),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The last stage's result over the documents of a folder of tables."""
    folder = run_dir(spark, "corpus_pipeline")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, base).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
