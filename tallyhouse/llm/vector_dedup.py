"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

A vector's signature has one bit per random hyperplane, recording which side it lies on. Each hash
table buckets the vectors by its own slice of the signature. Within a bucket, signatures are
compared first as a prefilter. Only the few vectors with a candidate match are then fetched and
compared by exact cosine similarity.

Identical vectors are deduplicated first, and large buckets are split into tiles. A tile emits a
neighbour count and one link per vector instead of every pair. A pair is counted only in the first
hash table in which it collides.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components, local_connected_components
from tallyhouse.llm.hashing import binomial_lower_bound
from tallyhouse.llm.tiles import TILE_KEY, block_id_range, assign_block, explode_tiles
from tallyhouse.llm.vectors import as_matrix, is_finite
from tallyhouse.operators.lookup import Lookup
from tallyhouse.workspace import materialize

_MIN_TABLE_BITS = 4

# Minimum signature length needed to reject dissimilar pairs, even if the tables use fewer bits.
_MIN_HYPERPLANES = 192

# Fraction of the false-negative budget allocated to the full-signature prefilter.
_PREFILTER_RISK_FRACTION = 0.01

_BUCKET_KEY = ["label", "dimensions", "bucket"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    label: Column | str | None = None,
    risk: float = 1e-3,
    vectors_per_block: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if they have the same ``label``, when given, and a double-precision cosine
    similarity of at least ``min_cosine``. There are no false positives. The false-negative
    probability is at most ``risk`` for a pair exactly at the threshold, regardless of input size,
    and much lower for more similar pairs. ``component_id`` is the smallest id in the connected
    component, and the vector with that id is marked ``kept``.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    a null or infinite component. Vectors of different lengths are not compared. Duplicate rows are
    linked to each other, and rows sharing an id belong to the same component. Other columns are
    ignored, and empty input produces an empty result.
    """
    rows = _add_dedup_key(embeddings, lit(0) if label is None else label)
    points = materialize(
        rows.filter("key IS NOT NULL")
        .groupBy("key", "label", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("point", monotonically_increasing_id())
    )
    (max_label_count,) = points.groupBy("label").count().agg(F.max("count")).first()
    hasher = HyperplaneHasher(
        min_cosine, risk, 2 * (max_label_count or 1) / vectors_per_block, seed
    )
    tile_links = materialize(_find_links_by_tile(points, hasher, vectors_per_block))

    neighbour_counts = tile_links.groupBy("point").agg(
        F.sum("neighbours").alias("neighbours")
    )
    n_links = col("copies") - 1 + coalesce("neighbours", lit(0))
    link_counts = points.join(neighbour_counts, "point", "left").select(
        "key", col("id").alias("other"), n_links.alias("n_links")
    )
    row_links = materialize(
        Lookup(link_counts.filter("n_links > 0"), ["key"]).attach(rows["id", "key"])
    )
    components = connected_components(
        row_links["id", "other"].union(tile_links["id", "other"])
    )
    component = coalesce("component", "id")
    return (
        Lookup(components, ["id"])
        .attach(row_links)
        .select(
            col("id").alias("vec_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
    )


class HyperplaneHasher:
    """Random-hyperplane LSH with at least ``buckets`` buckets per hash table.

    Uses enough tables to keep the false-negative probability within ``risk``.
    """

    def __init__(
        self, min_cosine: float, risk: float, buckets: float, seed: int
    ) -> None:
        if not 0 < min_cosine < 1 or not 0 < risk < 1:
            raise ValueError("min_cosine and risk must lie between 0 and 1")
        self.min_cosine, self._seed = min_cosine, seed
        bit_match_prob = 1 - math.acos(min_cosine) / math.pi
        self.bits = max(_MIN_TABLE_BITS, math.ceil(math.log2(buckets)))
        table_risk = risk * (1 - _PREFILTER_RISK_FRACTION)
        self.tables = math.ceil(
            math.log(table_risk) / math.log1p(-(bit_match_prob**self.bits))
        )
        self._planes = max(self.tables * self.bits, _MIN_HYPERPLANES)
        self._fewest_agreeing = binomial_lower_bound(
            self._planes, bit_match_prob, risk - table_risk
        )

    def sketch(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's packed ``signature`` and its ``buckets``, one per hash table."""
        lengths = pc.list_value_length(vectors).to_numpy()
        sign_bits = np.empty((len(vectors), self._planes), bool)
        for length in np.unique(lengths):
            normals = np.random.RandomState(self._seed).standard_normal(
                (length, self._planes)
            )
            length_mask = lengths == length
            sign_bits[length_mask] = (
                _to_unit_vectors(vectors.filter(length_mask), length) @ normals > 0
            )
        signatures = [packed.tobytes() for packed in np.packbits(sign_bits, axis=1)]
        return pa.StructArray.from_arrays(
            [
                pa.array(signatures, pa.binary()),
                pa.array(list(self._buckets(sign_bits))),
            ],
            ["signature", "buckets"],
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs assigned to this tile that pass the signature prefilter."""
        packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        sign_bits = np.unpackbits(
            packed.reshape(len(tile), -1), axis=1, count=self._planes
        )
        signs = 2 * sign_bits.astype(np.float32) - 1
        is_close = signs @ signs.T >= 2 * self._fewest_agreeing - self._planes
        low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
        order = (
            np.arange(len(tile))
            if low_block == high_block
            else tile["block"].to_numpy()
        )
        left, right = np.nonzero(is_close & (order[:, None] < order))
        table_index = tile["bucket"][0].as_py() >> self.bits
        for earlier_buckets in self._buckets(sign_bits).T[:table_index]:
            no_collision = earlier_buckets[left] != earlier_buckets[right]
            left = left[no_collision]
            right = right[no_collision]
        return left, right

    def _buckets(self, sign_bits: np.ndarray) -> np.ndarray:
        by_table = sign_bits[:, : self.tables * self.bits].reshape(
            len(sign_bits), self.tables, self.bits
        )
        codes = by_table @ (1 << np.arange(self.bits))
        return np.arange(self.tables) << self.bits | codes


def _add_dedup_key(embeddings: DataFrame, label: Column | str) -> DataFrame:
    """Add ``key``, a 128-bit hash of label and vector, or null for rows that cannot be linked."""
    rows = embeddings.select(col("vec_id").cast("long"), label, "embedding")
    rows = rows.toDF("id", "label", "vector")
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_finite("vector")
        & exists("vector", lambda component: component != 0)
    )
    hashes = [xxhash64(lit(salt), "label", "vector") for salt in range(2)]
    return rows.withColumn("key", when(is_valid, array(*hashes)))


def _find_links_by_tile(
    points: DataFrame, hasher: HyperplaneHasher, vectors_per_block: int
) -> DataFrame:
    """Return a ``neighbours`` count and a connected id, ``other``, per linked point and tile."""

    @arrow_udf("signature binary, buckets array<long>")
    def sketch(vectors: pa.Array) -> pa.Array:
        return hasher.sketch(vectors)

    sketched = points.withColumns(
        {"dimensions": size("vector"), "sketch": sketch("vector")}
    )
    sketches = materialize(sketched.select("point", "label", "dimensions", "sketch.*"))
    entries = sketches.withColumn("bucket", explode("buckets")).drop("buckets")
    block_counts = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / vectors_per_block).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = (
        Lookup(block_counts.filter("blocks > 1"), _BUCKET_KEY)
        .attach(entries)
        .withColumn("block", assign_block("point", num_blocks))
        .select(
            *entries.columns,
            "block",
            explode_tiles(col("block"), block_id_range(num_blocks)),
        )
    )
    candidates = tiles.groupBy(*_BUCKET_KEY, *TILE_KEY).applyInArrow(
        lambda tile: tile.take(np.union1d(*hasher.candidates(tile))), tiles.schema
    )
    return (
        candidates.join(points["point", "id", "copies", "vector"], "point")
        .groupBy(*_BUCKET_KEY, *TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile(tile, hasher),
            "point long, neighbours long, id long, other long",
        )
    )


def _verify_tile(tile: pa.Table, hasher: HyperplaneHasher) -> pa.Table:
    unit_vectors = _to_unit_vectors(tile["vector"], tile["dimensions"][0].as_py())
    left, right = hasher.candidates(tile)
    is_link = (unit_vectors @ unit_vectors.T)[left, right] >= hasher.min_cosine
    left, right = left[is_link], right[is_link]

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    np.add.at(neighbour_counts, left, copies[right])
    np.add.at(neighbour_counts, right, copies[left])
    root_ids = ids[local_connected_components(len(tile), left, right)]
    columns = {
        "point": tile["point"],
        "neighbours": neighbour_counts,
        "id": ids,
        "other": root_ids,
    }
    return pa.table(columns).filter(neighbour_counts > 0)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    matrix = as_matrix(vectors, length, np.float64)
    # Scale by the largest absolute component first so the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
