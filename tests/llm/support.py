"""Sample data and reference implementations for the training-data tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Texts that tokenizers and splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "a   b\n\nc \n d\t\te  ",
    "it's  we'll ''s I'M x'll'd",
    "12,345.6e7 --> (a)[b]{c}!!!",
    "naïve  café 　x y\x85 z \x1c\x1f w\x00",
    "日本語のテキスト、と emoji 🙂🙂 “quoted” — done",
    "<|endoftext|> is only text here",
]


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a dummy column for each space-separated name, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("extra") for name in [*names.split(), "dotted.name"]}
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random six-letter words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
