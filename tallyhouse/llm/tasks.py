"""Helpers for running Python on executors: per-worker model caching and bounded Arrow batches."""

from __future__ import annotations

import contextlib
import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

Model = TypeVar("Model")

# Maximum size of a model or vocabulary that is broadcast to executors.
MODEL_BYTES = 256 * 1024 * 1024

# Target amount of text to process at once, regardless of Spark's input batch size.
SLICE_BYTES = 4 * 1024 * 1024

# Spark's defaults are tuned for narrow rows. With full documents they produce batches of tens of
# megabytes, and the JVM holds several copies of each.
_WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "parquet.block.size": SLICE_BYTES,
}


class WorkerModelCache(Generic[Model]):
    """Lazily build a model once per Python worker and reuse it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Model]) -> None:
        pickled_factory = cloudpickle.dumps(factory)
        if len(pickled_factory) > MODEL_BYTES:
            raise ValueError(
                f"A model of {len(pickled_factory):,} bytes is too large to broadcast"
            )
        self._slot = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self) -> Model:
        """Return this worker's cached model, building it on first use."""
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["recipe"])()
        return cache["model"]


def configure_small_batches(spark: SparkSession) -> list[str]:
    """Set batch sizes suited to wide text rows unless already configured. Return the keys set."""
    missing_keys = [
        key for key in _WIDE_ROW_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _WIDE_ROW_SETTINGS[key])
    return missing_keys


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `configure_small_batches` for the duration of the ``with`` block."""
    applied_keys = configure_small_batches(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES` of whole texts, treating null as empty."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, end in pairwise([0, *starts, len(texts)]):
        yield texts[start:end]


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Wrap a function over an array of texts as an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(from_arrow_type(result_type))
    def batch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return batch_udf


def make_text_udf(
    func: Callable[[str], Any], result_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Like `make_batch_udf`, but for a function that takes a single text."""
    return make_batch_udf(
        lambda texts: pa.array([func(text) for text in texts.to_pylist()], result_type),
        result_type,
    )
