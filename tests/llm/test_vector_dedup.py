"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.llm.queries import near_duplicate_embeddings
from tallyhouse.llm.vector_dedup import HyperplaneHasher
from tests.llm.support import connected_components


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    neighbor_counts = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return [
        (vec_id, neighbor_counts[vec_id], root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    ]


def test_hasher_scales_bucket_count_and_preserves_recall():
    for buckets in (1, 10**4, 10**7):
        hasher = HyperplaneHasher(0.93, risk=1e-3, buckets=buckets, seed=0)
        per_table_recall = (1 - math.acos(0.93) / math.pi) ** hasher.bits
        assert (
            2**hasher.bits >= buckets and (1 - per_table_recall) ** hasher.tables < 1e-3
        )
