"""Dashboard queries. Each one first builds only the stored tables that its report depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import labels
from tallyhouse.operators import summaries
from tallyhouse.operators.cleaning import clean_sales, priced_sales
from tallyhouse.operators.columns import format_for_storage
from tallyhouse.plans import reports
from tallyhouse.queries.customers import customer_lifetime_value
from tallyhouse.queries.summaries import (
    category_performance,
    monthly_revenue,
    product_performance,
    revenue_growth,
)
from tallyhouse.sources.inputs import read_sales


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 categories by revenue."""
    return reports.get_top_categories(
        format_for_storage(category_performance(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue."""
    return reports.get_top_products(
        format_for_storage(product_performance(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by lifetime value."""
    return reports.get_top_customers(
        format_for_storage(customer_lifetime_value(spark, data_dir))
    )


def customer_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's lifetime value, order count and average order value for display."""
    return customer_lifetime_value(spark, data_dir).select(
        "customer_id",
        labels.format_dollars("customer_lifetime_value").alias("value_label"),
        labels.format_count("order_count").alias("orders_label"),
        labels.format_dollars_and_cents("avg_order_value").alias("avg_order_label"),
    )


def growth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format month-over-month growth for display; the first month shows ``N/A``."""
    label = labels.growth_label("mom_growth_pct").alias("growth_label")
    return revenue_growth(spark, data_dir).select("year_month", label)
