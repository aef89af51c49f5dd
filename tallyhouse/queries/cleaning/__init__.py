"""Queries for the cleaned sales and for individual cleaning and output formatting steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators import audits, cleaning, columns
from tallyhouse.sources.inputs import read_sales


def _load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_sales(read_sales(spark, data_dir))


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with prices, names and revenue imputed, dropping rows with a missing key."""
    return cleaning.clean_sales(read_sales(spark, data_dir))


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's imputed price and name, and the number of rows that need them."""
    return audits.compute_imputation_statistics(read_sales(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incomplete row, its imputed values and sources, and whether it was dropped."""
    return audits.audit_imputation(read_sales(spark, data_dir))


def category_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, with missing prices imputed from the category median."""
    raw = _load_raw_sales(spark, data_dir)
    return cleaning.fill_category_prices(raw, cleaning.FillValues(raw))


def filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, imputing prices from the category median or else the overall median."""
    raw = _load_raw_sales(spark, data_dir)
    fill_values = cleaning.FillValues(raw)
    return cleaning.fill_remaining_prices(
        cleaning.fill_category_prices(raw, fill_values), fill_values
    )


def filled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, with missing product names imputed from the category mode."""
    raw = _load_raw_sales(spark, data_dir)
    return cleaning.fill_product_names(raw, cleaning.FillValues(raw))


def derived_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, with missing revenue computed from the row's quantity and price."""
    return cleaning.derive_revenue(_load_raw_sales(spark, data_dir))


def amounts_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, with price and revenue rounded half to even to whole cents."""
    return cleaning.round_money(_load_raw_sales(spark, data_dir))


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have both an order ID and a date."""
    return cleaning.drop_missing_keys(_load_raw_sales(spark, data_dir))


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID and parsed date of each raw row."""
    return read_sales(spark, data_dir).select(
        "order_id", dates.parse_date("date").alias("date")
    )


def sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID, date and month key of each raw row."""
    return parsed_dates(spark, data_dir).withColumn(
        "year_month", dates.to_month_key("date")
    )


def order_dates_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first and last date, in the string format used by stored tables."""
    sales_by_order = cleaning.clean_sales_without_imputation(
        read_sales(spark, data_dir)
    ).groupBy("order_id")
    date_ranges = sales_by_order.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return columns.format_date_columns(date_ranges)


def billing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, reorder and rename four raw columns for a billing extract."""
    col_names = ["customer_id", "order_id", "date", "revenue"]
    return columns.select_and_rename(
        _load_raw_sales(spark, data_dir),
        col_names,
        {"date": "billed_on", "revenue": "amount"},
    )


def zero_filled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with numeric nulls set to 0, as in storage. String nulls are kept."""
    return columns.fill_numeric_nulls(read_sales(spark, data_dir))
