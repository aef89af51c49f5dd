"""Utilities for vectors stored as Spark arrays or NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite components."""
    return forall(vector, lambda component: F.abs(component) < math.inf).eqNullSafe(
        True
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if the vector fails `is_finite`."""
    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite(vector), quantized)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, right-padding them with zeros to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
