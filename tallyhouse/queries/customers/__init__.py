"""Queries for customer lifetime value and purchase behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import days_between
from tallyhouse.operators import distributions, lifecycle, segments, summaries
from tallyhouse.operators.cleaning import clean_sales_without_imputation, priced_sales
from tallyhouse.sources.inputs import read_sales


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, first and last purchase, average value and tenure per customer."""
    return summaries.customer_lifetime_value(priced_sales(read_sales(spark, data_dir)))


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's first and last purchase."""
    sales = clean_sales_without_imputation(read_sales(spark, data_dir))
    date_ranges = summaries.summarize(sales, ["customer_id"], ["first_day", "last_day"])
    return date_ranges.withColumn(
        "customer_tenure_days", days_between("first_day", "last_day")
    )


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts for 40 equal-width lifetime value bins."""
    return distributions.compute_clv_histogram(customer_lifetime_value(spark, data_dir))


def clv_tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint and marginal distributions of customer tenure and lifetime value."""
    return distributions.compute_clv_tenure_distribution(
        customer_lifetime_value(spark, data_dir)
    )


def clv_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by lifetime value, with their cumulative revenue share."""
    return segments.compute_clv_pareto(customer_lifetime_value(spark, data_dir))


def clv_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 50 customers per cohort for plotting."""
    return segments.sample_cohorts(customer_lifetime_value(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quintile scores."""
    return segments.compute_rfm_scores(priced_sales(read_sales(spark, data_dir)))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed customers."""
    return lifecycle.compute_growth_accounting(
        clean_sales_without_imputation(read_sales(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month revenue change, broken down by customer lifecycle status."""
    return lifecycle.compute_revenue_bridge(priced_sales(read_sales(spark, data_dir)))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's purchase interval statistics and whether they are overdue."""
    return lifecycle.compute_repeat_purchase_gaps(
        clean_sales_without_imputation(read_sales(spark, data_dir))
    )


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each yearly cohort yet to make a second purchase, by days elapsed."""
    return lifecycle.compute_second_purchase_survival(
        clean_sales_without_imputation(read_sales(spark, data_dir))
    )


def retention_by_entry_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by first-purchase category."""
    return lifecycle.compute_retention_by_entry_category(
        priced_sales(read_sales(spark, data_dir))
    )


def customer_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's region history, with one row per period of purchases in one region."""
    return lifecycle.build_customer_region_history(
        clean_sales_without_imputation(read_sales(spark, data_dir))
    )
