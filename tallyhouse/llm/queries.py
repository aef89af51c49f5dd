"""Predefined queries that apply each operator to a full table in a data directory.

The directory contains ``documents (doc_id, text, lang)``, ``pages (page_id, url, html)`` and
``embeddings (vec_id, embedding, label)`` as ``<name>.parquet``. Vocabularies are read from the
directory given by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import logging
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    crc32,
    length,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.byte_bpe import ByteBpeTokenizer, read_ranks
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.llm.packing import pack_documents, explode_sequence_pieces
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.text_dedup import find_near_duplicate_groups
from tallyhouse.llm.top_k import top_k_inner_product
from tallyhouse.llm.vector_dedup import find_near_duplicate_vectors
from tallyhouse.llm.vectors import quantize

# Spark redacts config values from logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tallyhouse.pseudonymSecret"
_DEMO_KEY = "a public key for trial runs"

# End-of-document token id, appended to each document in a packed sequence.
_DOCUMENT_END_ID = 1

_TOKEN_DIGEST_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure demo key."""
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (secret or _DEMO_KEY).encode()


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ids and checksum."""
    sequences = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json"), _DOCUMENT_END_ID
    )
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of its pseudonyms."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are connected by cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    tokenizer = ByteBpeTokenizer(
        spark, read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    )

    def compute_digests(ids: pa.ListScalar) -> tuple:
        payloads = ids.values.to_numpy().astype("<u4"), tokenizer.spell(ids)
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    # Use a single UDF because Spark would re-encode the text for each UDF that consumes the ids.
    @arrow_udf(from_arrow_type(_TOKEN_DIGEST_TYPE))
    def digests_udf(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(compute_digests, id_lists), _TOKEN_DIGEST_TYPE)

    docs = read_table(spark, data_dir, "documents")
    digests_df = docs.select(
        "doc_id", digests_udf(tokenizer.encode("text")).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected by at least 85% overlap in three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHasher(shingle_words=3, percent=85))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    docs = scan_licenses(read_table(spark, data_dir, "documents"))
    license_names = array_sort(array_distinct("license_matches.license"))
    return docs.select("doc_id", license_names.alias("licenses"), "license_matches")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    queries = vectors.where(col("vec_id") % 100 == 0)
    return top_k_inner_product(queries, vectors, k=10, skip_own_id=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = fit_language_model(docs.where(~is_held_out)).identify(spark, "text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
    )
