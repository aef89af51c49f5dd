"""Sales aggregations by product, category, region, salesperson and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import affinity, cube, distributions, summaries, trends
from tallyhouse.operators.cleaning import clean_sales, priced_sales
from tallyhouse.operators.ranking import revenue_sort_order, add_row_number
from tallyhouse.sources.inputs import read_sales


def _load_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_sales(read_sales(spark, data_dir))


def _aggregate_revenue_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return summaries.summarize(
        _load_priced_sales(spark, data_dir), [key], ["total_revenue"]
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, order count and average price per product."""
    return summaries.product_performance(clean_sales(read_sales(spark, data_dir)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, order count and product count per category."""
    return summaries.category_performance(clean_sales(read_sales(spark, data_dir)))


def regional_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value, customer count and units per region."""
    return summaries.regional_breakdown(_load_priced_sales(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, customer count and growth per month."""
    return summaries.monthly_revenue(_load_priced_sales(spark, data_dir))


def salesperson_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value, customer count and rank per salesperson."""
    return summaries.compute_salesperson_performance(
        _load_priced_sales(spark, data_dir)
    )


def regional_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region."""
    return summaries.compute_monthly_revenue(
        _load_priced_sales(spark, data_dir), ["region"]
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only monthly revenue and growth, skipping the more expensive distinct counts."""
    return summaries.add_growth(_aggregate_revenue_by(spark, data_dir, "year_month"))


def salesperson_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only revenue and rank per salesperson, skipping the more expensive distinct counts."""
    return summaries.rank_salespeople(
        _aggregate_revenue_by(spark, data_dir, "salesperson")
    )


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of total revenue as a fraction."""
    return trends.add_revenue_share(_aggregate_revenue_by(spark, data_dir, "region"))


def regions_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional summary sorted by descending revenue, with row numbers."""
    return add_row_number(
        regional_breakdown(spark, data_dir), revenue_sort_order("region")
    ).orderBy("position")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order, with row numbers."""
    return add_row_number(
        _aggregate_revenue_by(spark, data_dir, "year_month"), ["year_month"]
    ).orderBy("position")


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's growth since its previous month with sales, with a display label."""
    return trends.compute_monthly_growth(
        _load_priced_sales(spark, data_dir), ["product_category"]
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly and year-to-date revenue with the prior year."""
    return trends.compute_year_over_year(
        _load_priced_sales(spark, data_dir), ["product_category"]
    )


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into price, volume and mix effects."""
    return trends.compute_price_volume_mix(clean_sales(read_sales(spark, data_dir)))


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day revenue, order count and customer count for each day."""
    return trends.compute_rolling_kpis(_load_priced_sales(spark, data_dir))


def salesperson_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each month and report their change in rank."""
    return trends.rank_salespeople_by_month(_load_priced_sales(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products per region and month, with their share of sales."""
    return trends.get_top_products_by_region_month(
        clean_sales(read_sales(spark, data_dir))
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of total order value per month."""
    return distributions.compute_order_value_percentiles(
        _load_priced_sales(spark, data_dir)
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return affinity.compute_product_affinity(read_sales(spark, data_dir))
