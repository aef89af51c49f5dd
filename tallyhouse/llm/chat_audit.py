"""Compute digests of formatted examples for reconciliation against the source conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.chat import parse_turns, extract_trainable_text

_BATCH_ROWS = 10_000

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Return one digest row per conversation, using only its examples' texts and loss ranges.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each turn of the last
    example. ``loss_sha256`` hashes the trainable text of all examples in order, and
    ``formatted_chars`` is the total length of all examples.

    Single-part conversations are hashed without a further shuffle. SHA-256 digests cannot be
    merged, so the parts of longer ones are streamed through the hash in order, without holding
    the whole conversation in memory.
    """
    parts = _reconstruct_parts(examples)
    single_part_digests = parts.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256),
        length("trainable"),
        sha2("trainable", 256),
        "formatted_chars",
    )
    multi_part = parts.where("n_parts > 1").repartition("conv_id")
    multi_part_digests = multi_part.sortWithinPartitions("conv_id", "part").mapInArrow(
        _digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )
    return multi_part_digests.union(single_part_digests)


def _reconstruct_parts(examples: DataFrame) -> DataFrame:
    """Rebuild each part's ``transcript`` from the last example and ``trainable`` text from all."""
    is_last = col("example") == col("n_examples") - 1
    parsed = examples.withColumn(
        "turns", parse_turns(when(is_last, col("text")).otherwise(""))
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )

    def concat_in_order(text: Column) -> Column:
        sorted_texts = sort_array(collect_list(struct("example", text.alias("text"))))
        return array_join(sorted_texts["text"], "")

    return parsed.groupBy("conv_id", "part", "n_parts").agg(
        F.sum(size("turns")).alias("n_turns"),
        concat_in_order(array_join(lines, "")).alias("transcript"),
        concat_in_order(extract_trainable_text()).alias("trainable"),
        F.sum(length("text")).alias("formatted_chars"),
    )


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        turns_hash.update(row["transcript"].encode())
        loss_hash.update(row["trainable"].encode())
        n_turns += row["n_turns"]
        loss_chars += len(row["trainable"])
        formatted_chars += row["formatted_chars"]
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, (conv_id, *values)))
