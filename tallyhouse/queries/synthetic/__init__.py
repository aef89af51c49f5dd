"""Seeded test data matching the real sales in size and mix, and masking of sensitive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.functions import draws
from tallyhouse.functions.labels import format_padded_id
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.sources import synthetic
from tallyhouse.sources.inputs import read_input, read_sales
from tallyhouse.workspace import new_scratch_path


def _load_market(spark: SparkSession, data_dir: str) -> synthetic.Market:
    return synthetic.build_market_from_sales(
        read_sales(spark, data_dir),
        read_input(spark, data_dir, "product_catalog"),
        read_input(spark, data_dir, "rep_roster"),
    )


def _load_distinct_values(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        read_sales(spark, data_dir)
        .filter(all_not_null(*columns))
        .select(*columns)
        .distinct()
    )


def _uniform_per_order(salt: str) -> Column:
    return draws.uniform_draw(draws.DEFAULT_SEED, salt, "order_id")


def complete_synthetic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic sales with the row count and mix of the real data, without nulls."""
    num_rows = read_sales(spark, data_dir).count()
    return synthetic.generate_sales(
        _load_market(spark, data_dir), num_rows, blank_rates={}
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject null revenues, prices and product names into the real sales to test cleaning."""
    return synthetic.inject_nulls(read_sales(spark, data_dir))


def stand_in_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a uniformly sampled date."""
    order_date = draws.random_date(_uniform_per_order("date"), *synthetic.DATE_RANGE)
    return _load_distinct_values(spark, data_dir, "order_id").withColumn(
        "date", order_date
    )


def stand_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a random region, weighted by the observed region frequencies."""
    sales_df = read_sales(spark, data_dir)
    roster_df = read_input(spark, data_dir, "rep_roster")
    weights = synthetic.count_frequencies(sales_df, roster_df, "region")
    region = draws.weighted_choice(_uniform_per_order("region"), weights)
    return _load_distinct_values(spark, data_dir, "order_id").withColumn(
        "region", region
    )


def stand_in_products_and_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a catalog product for each order's category and a salesperson for its region."""
    catalog_df = read_input(spark, data_dir, "product_catalog")
    roster_df = read_input(spark, data_dir, "rep_roster")
    df = _load_distinct_values(
        spark, data_dir, "order_id", "product_category", "region"
    )
    df = synthetic.join_random_member(
        df, catalog_df, "product_category", _uniform_per_order("product")
    )
    return synthetic.join_random_member(
        df, roster_df, "region", _uniform_per_order("salesperson")
    )


def stand_in_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers sequential surrogate IDs like ``C-00001``, by descending row count."""
    by_customer = (
        read_sales(spark, data_dir)
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
    )
    ranked_df = add_running_totals(
        by_customer.count(), [desc("count"), "customer_id"], "count"
    )
    return ranked_df.select(
        "customer_id", format_padded_id("C", "rank", 5).alias("stand_in_id")
    )
