"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that receives the full output of the previous
stage. Every stage except the last preserves the ``documents`` schema.

Stages are evaluated lazily, so calling one directly leaves small batch sizes configured on the
session if none were set. `run` restores the original settings when it finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.queries import get_pseudonym_key, read_table, build_training_pieces
from tallyhouse.llm.tasks import configure_small_batches, small_batches
from tallyhouse.llm.text_dedup import drop_near_duplicates
from tallyhouse.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not match any language in the corpus."""
    configure_small_batches(spark)
    return docs.filter(~fit_language_model(docs).identify(spark, "text")["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs, MinHasher(shingle_words=5, percent=80))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the text and recompute ``n_chars``."""
    configure_small_batches(spark)
    pseudonymized = pseudonymize(
        docs.select("text", struct("*").alias("row")), get_pseudonym_key(spark)
    )
    rows = pseudonymized.select(col("row").withField("text", col("text")).alias("row"))
    return rows.select("row.*").withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    configure_small_batches(spark)
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
