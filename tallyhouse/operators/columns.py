"""Column-level helpers and transformations that do not add or remove rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nanvl
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType

from tallyhouse.functions.dates import format_date
from tallyhouse.schema import require_columns


def get_columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def all_not_null(*columns: str) -> Column:
    """Return true where no given column is null. Unlike ``dropna``, it pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def select_and_rename(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the given columns in order and apply any ``renames``."""
    return (
        require_columns(df, columns)
        .select(*columns)
        .withColumnsRenamed(dict(renames or {}))
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that it counts as missing and does not propagate through sums."""
    float_cols = get_columns_of_type(df, DoubleType, FloatType)
    return df.withColumns({name: nanvl(name, lit(None)) for name in float_cols})


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls in numeric columns with 0. String columns are left unchanged."""
    return df.fillna(0)


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format every date column as a ``yyyy-MM-dd`` string."""
    return df.withColumns(
        {name: format_date(name) for name in get_columns_of_type(df, DateType)}
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace the spaces in column names with underscores."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def format_for_storage(df: DataFrame) -> DataFrame:
    """Format a table for consumers: string dates, no numeric nulls, no spaces in column names."""
    return fill_numeric_nulls(format_date_columns(sanitize_column_names(df)))
