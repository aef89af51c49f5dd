"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = _build_schema(
    order_id=StringType(),
    date=StringType(),
    customer_id=StringType(),
    product_category=StringType(),
    product_name=StringType(),
    quantity=LongType(),
    unit_price=DoubleType(),
    revenue=DoubleType(),
    region=StringType(),
    salesperson=StringType(),
)

SALES_COLUMNS = tuple(SALES.fieldNames())
PRODUCT_KEY = ("product_name", "product_category")
LABEL_COLUMNS = ("product_category", "product_name", "region", "salesperson")
ORDER_COLUMNS = ("order_id", "date", "customer_id", "region", "salesperson")
LINE_COLUMNS = ("product_category", "product_name", "quantity", "unit_price", "revenue")

# Column names used for revenue across the tables.
REVENUE_COLUMNS = ("revenue", "total_revenue", "customer_lifetime_value")

SALES_FEED = StructType(
    [*_build_schema(record_id=LongType(), received_at=TimestampNTZType()), *SALES]
)

ORDER_CORRECTIONS = StructType(
    [
        *_build_schema(
            correction_id=LongType(), issued_at=TimestampNTZType(), kind=StringType()
        ),
        *(SALES[name] for name in ORDER_COLUMNS),
        StructField(
            "order_lines", ArrayType(StructType([SALES[name] for name in LINE_COLUMNS]))
        ),
    ]
)

SALES_RETURNS = _build_schema(
    return_id=LongType(),
    date=StringType(),
    customer_id=StringType(),
    product_category=StringType(),
    product_name=StringType(),
    quantity=LongType(),
)

CSV_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

PRODUCT_CATALOG = _build_schema(
    product_name=StringType(),
    product_category=StringType(),
    low_price=DoubleType(),
    high_price=DoubleType(),
)

REP_ROSTER = _build_schema(salesperson=StringType(), region=StringType())


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a `SchemaError` listing the missing columns."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"Missing column: {', '.join(missing_columns)}")
    return df


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise a `SchemaError` for missing columns or type mismatches."""
    actual_types = dict(require_columns(df, schema.fieldNames()).dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Wrong column type: {'; '.join(mismatches)}")
    return df
