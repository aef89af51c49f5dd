"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node is
relabelled with the minimum of itself and its neighbours under a new random ordering. This merges a
constant fraction of the nodes regardless of topology, so even a long chain needs only O(log n)
iterations. A high-degree node costs no more than an aggregation and a skew-resistant lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.lookup import Lookup
from tallyhouse.settings import SINGLE_TASK_ROWS
from tallyhouse.workspace import materialize_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each node in the edges ``(id, other)``, both of type long.

    Each component is labelled with its smallest id. Self-loops and edges to null are ignored.
    The graph is contracted until its edge count is small enough to finish in a single task.
    """
    edges, n_edges = _materialize_edges(raw_edges)
    label_maps: list[Lookup] = []
    while n_edges > SINGLE_TASK_ROWS.of(raw_edges.sparkSession):
        label_maps.append(
            Lookup(_select_min_neighbours(edges, seed=len(label_maps)), ["id"])
        )
        edges, n_edges = _materialize_edges(_contract_edges(edges, label_maps[-1]))
    components = edges.coalesce(1).mapInArrow(
        _solve_partition, "id long, component long"
    )
    return _expand_components(components, label_maps) if label_maps else components


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` of an in-memory graph with their smallest reachable node."""
    labels = np.arange(n_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _materialize_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    edges = raw_edges.filter(col("id") != col("other")).select("id", "other")
    edges, metrics = materialize_with_metrics(edges, count=count("*"))
    return edges, metrics["count"]


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(col_name: str):
        return xxhash64(lit(seed), col_name)

    min_endpoint = when(hash_node("id") < hash_node("other"), col("id")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("id", "other")).alias("id"), min_endpoint.alias("name")
    )
    return candidates.groupBy("id").agg(min_by("name", hash_node("name")).alias("name"))


def _contract_edges(edges: DataFrame, label_map: Lookup) -> DataFrame:
    reversed_edges = label_map.attach(edges).select(
        col("other").alias("id"), col("name").alias("other")
    )
    endpoints = [
        least("name", "other").alias("id"),
        greatest("name", "other").alias("other"),
    ]
    return label_map.attach(reversed_edges).select(*endpoints).distinct()


def _solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.column_stack(batch.columns) for batch in batches]
    if pairs:
        ids, endpoints = np.unique(np.concatenate(pairs).ravel(), return_inverse=True)
        labels = local_connected_components(len(ids), endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"id": ids, "component": ids[labels]})


def _expand_components(components: DataFrame, label_maps: list[Lookup]) -> DataFrame:
    """Map the contracted graph's components back to the original nodes, smallest table first."""
    for label_map in reversed(label_maps):
        component_lookup = Lookup(components.withColumnRenamed("id", "name"), ["name"])
        components = component_lookup.attach(label_map.table).select(
            "id", coalesce("component", "name").alias("component")
        )
    min_ids = Lookup(
        components.groupBy("component").agg(F.min("id").alias("min")), ["component"]
    )
    return min_ids.attach(components).select("id", col("min").alias("component"))
