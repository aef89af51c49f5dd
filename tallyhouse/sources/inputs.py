"""Readers for the input tables, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from tallyhouse import schema
from tallyhouse.operators.columns import get_columns_of_type

INPUT_TABLES = {
    "sales_raw": schema.SALES,
    "sales_csv": schema.CSV_LINES,
    "sales_feed": schema.SALES_FEED,
    "order_corrections": schema.ORDER_CORRECTIONS,
    "sales_returns": schema.SALES_RETURNS,
    "product_catalog": schema.PRODUCT_CATALOG,
    "rep_roster": schema.REP_ROSTER,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's declared columns, failing fast if any is missing or mistyped."""
    expected_schema = INPUT_TABLES[table_name]
    path = input_path(data_dir, table_name)
    # Infer the schema first: an explicit read schema would silently fill missing columns with nulls.
    df = spark.read.parquet(path)
    if df.schema == expected_schema:
        return df
    # Timestamps are inferred as TIMESTAMP or TIMESTAMP_NTZ depending on the session, so accept both.
    timestamp_columns = get_columns_of_type(df, TimestampType)
    schema.require_schema(
        df.withColumns(
            {name: df[name].cast("timestamp_ntz") for name in timestamp_columns}
        ),
        expected_schema,
    )
    return (
        spark.read.schema(expected_schema).parquet(path).select(*expected_schema.names)
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history."""
    return read_input(spark, data_dir, "sales_raw")
