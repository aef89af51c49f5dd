"""Exact top-k inner product search using one ball tree per shard.

Candidates are partitioned into shards and queries into blocks, both of bounded size. The shards
are searched in a few rounds of increasing size. After each round, every query's current kth score
is passed to the remaining shards as a lower bound, which they use to prune the search and filter
their results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
)

from tallyhouse.llm.ball_tree import NO_SCORE, BallTree
from tallyhouse.llm.tiles import block_id_range, assign_block
from tallyhouse.llm.vectors import as_matrix, is_finite
from tallyhouse.workspace import materialize, materialize_with_metrics

# Each round multiplies the total number of shards searched by this factor.
_ROUND_GROWTH_FACTOR = 32

# Number of queries batched into one tree traversal.
_QUERIES_PER_TRAVERSAL = 2048

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    rows_per_shard: int = 32_768,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` candidates of each query.

    Both inputs need a ``vec_id`` and an integer ``embedding``, as produced by `vectors.quantize`,
    so scores are exact. Ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. A task holds at most about ``rows_per_shard`` candidates and as
    many queries.

    Rows with a null id, vector or vector component are excluded. Shorter vectors are zero-padded.
    A duplicate candidate can occupy several ranks. Duplicate queries are deduplicated, and
    different queries with the same id share one ranking. Other columns are ignored, and empty
    input produces an empty result. Scores that overflow 64 bits raise an error.
    """
    if k < 1 or rows_per_shard < 1:
        raise ValueError("k and shard_rows must be positive")
    queries, query_count = _materialize_with_row_numbers(
        _filter_valid_vectors(queries).distinct()
    )
    candidates, candidate_count = _materialize_with_row_numbers(
        _filter_valid_vectors(candidates)
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(candidate_count / rows_per_shard), parallelism)
    num_blocks = lit(max(math.ceil(query_count / rows_per_shard), 1)).cast("long")
    queries = queries.select(
        col("id").alias("query_id"),
        "vector",
        assign_block("row", num_blocks).alias("block"),
    )
    candidates = candidates.select(
        "id", "vector", assign_block("row", lit(num_shards)).alias("shard")
    )

    def search_shards(
        bounded_queries: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        shard_ids = sequence(lit(first_shard), lit(last_shard).cast("long"))
        round_queries = bounded_queries.withColumn("shard", explode(shard_ids))
        round_candidates = candidates.filter(
            col("shard").between(first_shard, last_shard)
        )
        round_candidates = round_candidates.withColumn(
            "block", explode(block_id_range(num_blocks))
        )
        return (
            round_queries.groupBy("shard", "block")
            .cogroup(round_candidates.groupBy("shard", "block"))
            .applyInArrow(
                lambda query_block, shard: _search_shard(
                    query_block, shard, k, skip_own_id
                ),
                "query_id long, vec_id long, score long",
            )
        )

    top_hits = _rank_top_k(
        search_shards(queries.withColumn("floor", lit(None).cast("long")), 0, 0), k
    )
    for first_shard, last_shard in _iter_remaining_rounds(num_shards):
        top_hits = materialize(top_hits)
        lower_bounds = top_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        hits = search_shards(
            queries.join(lower_bounds, "query_id", "left"), first_shard, last_shard
        )
        top_hits = _rank_top_k(top_hits.select(*_HIT_COLUMNS).union(hits), k)
    return top_hits


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    if dict(df.select("embedding").dtypes)["embedding"] not in (
        "array<bigint>",
        "array<int>",
    ):
        raise TypeError(
            "Exact search needs vectors of whole numbers; quantize them first"
        )
    vectors = df.select(col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    return vectors.filter(col("id").isNotNull() & is_finite("vector"))


def _materialize_with_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with unique row ids and return it with its row count.

    Partitioning by row id avoids skew even when rows are identical.
    """
    with_row_ids = df.withColumn("row", monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(with_row_ids, count=count("*"))
    return materialized, metrics["count"]


def _iter_remaining_rounds(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive shard range of each round after the first, which searches shard 0."""
    first_shard = 1
    while first_shard < num_shards:
        yield first_shard, min(first_shard * _ROUND_GROWTH_FACTOR, num_shards) - 1
        first_shard *= _ROUND_GROWTH_FACTOR


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(query_block) or not len(shard):
        return pa.schema(dict.fromkeys(_HIT_COLUMNS, pa.int64())).empty_table()
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_block, shard)
    )
    tree = BallTree(shard["id"].to_numpy(), as_matrix(shard["vector"], width, np.int64))
    hits = []
    for batch in query_block.to_batches(_QUERIES_PER_TRAVERSAL):
        query_ids = batch["query_id"].to_numpy()
        ids, scores = tree.search(
            as_matrix(batch["vector"], width, np.int64),
            k,
            floors=batch["floor"].fill_null(NO_SCORE).to_numpy(),
            own_ids=query_ids if skip_own_id else None,
        )
        is_hit = scores != NO_SCORE
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        hits.append(
            pa.table([hit_query_ids, ids[is_hit], scores[is_hit]], names=_HIT_COLUMNS)
        )
    return pa.concat_tables(hits)
