"""Near-duplicate document detection using b-bit MinHash and LSH banding.

Documents that share an LSH bucket are candidates. Their similarity is estimated from the packed
signatures, and pairs that pass this prefilter are verified on their full shingle sets. Only the
connected components are needed, so already connected pairs are skipped and no table of candidate
pairs is built:

1. Documents with identical shingle sets are deduplicated.
2. Each candidate is assigned a *home block*, a bounded block of documents with which it shares
   buckets, and is compared within it. A few documents from each oversized neighbourhood are
   replicated to all its blocks and to one block of each neighbourhood they are adjacent to. This
   connects highly similar documents in linear time.
3. Candidates still in different components are compared by signature, per bucket and in tiles.
   Documents that may be linked are then shuffled to the tile for their two home blocks and verified.

Every candidate pair is therefore either connected or compared, and no task holds more than two
home blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import SKETCH_TYPE, MinHasher, ShingleSetCache
from tallyhouse.llm.tasks import make_batch_udf
from tallyhouse.llm.tiles import TILE_KEY, block_id_range, assign_block, explode_tiles
from tallyhouse.operators.lookup import Lookup
from tallyhouse.workspace import materialize

# A document takes one slot in its home block per this many shingles, rounded up.
_SHINGLES_PER_BLOCK_SLOT = 2000

# Approximate number of documents in an oversized neighbourhood replicated to all its blocks.
_VISITOR_FACTOR = 8

# Signatures are small, so a block holds this many times more signatures than texts.
_SIGNATURES_PER_BLOCK_SLOT = 4

_TEXT_KEY = ["id", "text_hash"]
_COMPARISON_COLUMNS = ["id", "component", "signature", "text"]


def find_near_duplicate_groups(
    docs: DataFrame, hasher: MinHasher | None = None, docs_per_block: int = 250
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the document's connected component, and the document
    with that id is marked ``kept``. ``hasher`` defines when two documents are linked; the default
    is 80% similarity on five-word shingles. ``docs_per_block`` bounds the work per task and does
    not affect which pairs are found.

    Rows with a null id, or with text that is null or has no words, are never linked. Rows sharing
    an id are treated as one document with the links of all its texts. Texts are never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    hasher = hasher or MinHasher()
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    sketched = texts.withColumn(
        "sketch", make_batch_udf(hasher.sketch, SKETCH_TYPE)("text")
    )
    sketches = materialize(sketched.select(*_TEXT_KEY, "sketch.*"))

    unique_sketches, duplicate_links = _deduplicate_sketches(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
    )
    block_lookup = Lookup(
        _assign_candidate_blocks(unique_sketches, docs_per_block), _TEXT_KEY
    )
    candidates = materialize(
        block_lookup.attach(texts, "inner").dropDuplicates(_TEXT_KEY)
    )
    intra_block_links = materialize(_find_intra_block_links(candidates, hasher))
    cross_block_links = _find_cross_block_links(
        _add_component(candidates, intra_block_links),
        hasher,
        docs_per_block * _SIGNATURES_PER_BLOCK_SLOT,
    )

    grouped = _add_component(
        sketches, duplicate_links.union(intra_block_links).union(cross_block_links)
    )
    return grouped.select(
        col("id").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher | None = None) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per group from `find_near_duplicate_groups`.

    If several rows share the kept id, the one whose text sorts last is retained.
    """
    id_counts = (
        find_near_duplicate_groups(docs, hasher).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = Lookup(
        id_counts.filter("NOT kept OR count > 1").drop("count"), ["doc_id"]
    )
    repeated_kept_ids = Lookup(duplicate_ids.table.filter("kept"), ["doc_id"])
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    max_text_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    deduplicated = (
        repeated_kept_ids.attach(rows, "left_semi").groupBy("doc_id").agg(max_text_row)
    )
    return duplicate_ids.attach(rows, "left_anti").union(deduplicated).select("row.*")


def _add_component(df: DataFrame, links: DataFrame) -> DataFrame:
    joined = Lookup(connected_components(links), ["id"]).attach(df)
    return joined.withColumn("component", coalesce("component", "id"))


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch for each shingle set, and links from its duplicates to it."""
    first_sketch = F.min(
        struct(*_TEXT_KEY, "n_shingles", "signature", "buckets")
    ).alias("first")
    by_digest = sketches.groupBy("digest").agg(first_sketch, count("*").alias("copies"))
    unique_sketches = materialize(by_digest.select("digest", "copies", "first.*"))
    duplicated = unique_sketches.filter("copies > 1").select(
        "digest", col("id").alias("other")
    )
    links = Lookup(duplicated, ["digest"]).attach(
        sketches.select("digest", "id"), "inner"
    )
    return unique_sketches, links.select("id", "other")


def _assign_candidate_blocks(
    unique_sketches: DataFrame, docs_per_block: int
) -> DataFrame:
    """Assign a home block to each document that shares a bucket with another.

    The result includes the shared ``buckets`` and, in ``visits``, the blocks the document is sent
    to. A document's neighbourhood is the minimum id hash across all members of its buckets. Near
    duplicates share many buckets, so they almost always get the same neighbourhood.
    """
    entries = unique_sketches.select(*_TEXT_KEY, explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(xxhash64("id")).alias("first"), count("*").alias("members")
    )
    shared_buckets = Lookup(
        bucket_stats.filter("members > 1").drop("members"), ["bucket"]
    )
    candidates = materialize(
        shared_buckets.attach(entries, "inner")
        .groupBy(*_TEXT_KEY)
        .agg(
            collect_set("first").alias("bordering"),
            collect_list("bucket").alias("buckets"),
        )
        .withColumn("neighbourhood", array_min("bordering"))
        .join(unique_sketches.select(*_TEXT_KEY, "n_shingles", "signature"), _TEXT_KEY)
    )

    num_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT))
    neighbourhood_sizes = candidates.groupBy("neighbourhood").agg(
        ceil(num_slots / docs_per_block).alias("blocks"), count("*").alias("members")
    )
    num_blocks = coalesce("blocks", lit(1))
    home_block = _home_block_key("neighbourhood", assign_block("text_hash", num_blocks))
    is_replicated = pmod("text_hash", col("members")) < _VISITOR_FACTOR
    replica_blocks = array_union(
        transform(
            block_id_range(num_blocks),
            lambda block: _home_block_key("neighbourhood", block),
        ),
        transform(
            "bordering", lambda neighbourhood: _home_block_key(neighbourhood, lit(0))
        ),
    )
    return (
        Lookup(neighbourhood_sizes.filter("blocks > 1"), ["neighbourhood"])
        .attach(candidates)
        .select(
            *_TEXT_KEY,
            "signature",
            "buckets",
            home_block.alias("home"),
            when(is_replicated, replica_blocks)
            .otherwise(array(home_block))
            .alias("visits"),
        )
    )


def _home_block_key(neighbourhood: Column | str, block: Column) -> Column:
    return xxhash64(neighbourhood, block.cast("long"))


def _find_intra_block_links(candidates: DataFrame, hasher: MinHasher) -> DataFrame:
    block_members = candidates.withColumn("component", col("id")).select(
        explode("visits").alias("visited"), *_COMPARISON_COLUMNS
    )
    return block_members.groupBy("visited").applyInArrow(
        lambda tile: _verify_links(tile, np.arange(len(tile)), hasher),
        "id long, other long",
    )


def _find_cross_block_links(
    candidates: DataFrame, hasher: MinHasher, block_size: int
) -> DataFrame:
    candidate_blocks = (
        _build_unresolved_tiles(candidates, block_size)
        .groupBy("bucket", *TILE_KEY)
        .applyInArrow(
            lambda tile: _find_candidate_blocks(tile, hasher),
            "id long, text_hash long, homes array<long>",
        )
        .groupBy(*_TEXT_KEY)
        .agg(array_distinct(flatten(collect_set("homes"))).alias("homes"))
    )
    tiles = (
        Lookup(candidate_blocks, _TEXT_KEY)
        .attach(candidates, "inner")
        .select(explode_tiles(col("home"), col("homes")), "home", *_COMPARISON_COLUMNS)
    )
    return tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _verify_links(tile, tile["home"].to_numpy(), hasher),
        "id long, other long",
    )


def _build_unresolved_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Split buckets that span multiple components and home blocks into tiles.

    A bucket's largest component fills the last (inner) blocks, which are not paired with each
    other. The work therefore stays linear when a bucket holds one huge component and only a few
    other documents.
    """
    members = candidates.select(
        *_TEXT_KEY, "home", "component", "signature", explode("buckets").alias("bucket")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("home").alias("lowest"),
        F.max("home").alias("highest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", "size").alias("largest"),
        ceil(F.max("size") / block_size).alias("inner_blocks"),
        ceil((F.sum("size") - F.max("size")) / block_size).alias("outer_blocks"),
        (F.min("lowest") < F.max("highest")).alias("spans_homes"),
    )
    unresolved = Lookup(
        bucket_stats.filter("outer_blocks > 0 AND spans_homes"), ["bucket"]
    )

    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    is_inner = col("component") == col("largest")
    block = when(is_inner, num_outer + assign_block("text_hash", num_inner)).otherwise(
        assign_block("text_hash", num_outer)
    )
    paired_blocks = block_id_range(
        when(is_inner, num_outer).otherwise(num_outer + num_inner)
    )
    return unresolved.attach(members, "inner").select(
        *members.columns, explode_tiles(block, paired_blocks)
    )


def _find_candidate_blocks(tile: pa.Table, hasher: MinHasher) -> pa.Table:
    """For each document in a tile, find other home blocks that may hold an unconnected match."""
    signatures = hasher.unpack(tile["signature"].to_pylist())
    home_blocks = tile["home"].to_numpy()
    components = tile["component"].to_numpy()
    row_indices, candidate_blocks = [], []
    for row, signature in enumerate(signatures):
        is_candidate = hasher.estimate(signature, signatures) >= hasher.lowest_estimate
        blocks = home_blocks[
            is_candidate
            & (components != components[row])
            & (home_blocks != home_blocks[row])
        ]
        if len(blocks):
            row_indices.append(row)
            candidate_blocks.append(np.unique(blocks))
    documents = tile.select(_TEXT_KEY).take(pa.array(row_indices, pa.int64()))
    return documents.append_column(
        "homes", pa.array(candidate_blocks, pa.list_(pa.int64()))
    )


def _verify_links(tile: pa.Table, group_ids: np.ndarray, hasher: MinHasher) -> pa.Table:
    """Return a minimal set of verified links that connects the near duplicates in a tile.

    Only rows with different ``group_ids`` are compared.
    """
    signatures = hasher.unpack(tile["signature"].to_pylist())
    ids = tile["id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = ShingleSetCache(tile["text"], hasher)
    left, right = [], []
    # The first row processed is checked against all others, so a group of highly similar
    # documents is connected in one iteration.
    for row in range(len(tile) - 1, 0, -1):
        candidates = np.flatnonzero(
            (components[:row] != components[row]) & (group_ids[:row] != group_ids[row])
        )
        estimates = hasher.estimate(signatures[row], signatures[candidates])
        candidates = candidates[estimates >= hasher.lowest_estimate]
        if len(candidates):
            matches = shingle_sets.near(row, candidates)
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            left += [row] * len(first_indices)
            right += matches[first_indices].tolist()
    return pa.table({"id": ids[left], "other": ids[right]})
