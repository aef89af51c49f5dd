"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sketches
from tallyhouse.operators.cleaning import clean_sales_without_imputation
from tallyhouse.queries.customers import customer_lifetime_value
from tallyhouse.sources.inputs import read_sales


def approx_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price per category, with a rank error of at most 0.01%."""
    return sketches.approx_median_prices(read_sales(spark, data_dir))


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value percentiles, with a rank error of at most 0.01%."""
    return sketches.approx_clv_quantiles(customer_lifetime_value(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with about 0.4% or more of all rows, who skew the metrics."""
    return sketches.approx_heavy_customers(read_sales(spark, data_dir))
