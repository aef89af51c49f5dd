"""Column expressions built entirely from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
