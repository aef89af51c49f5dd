"""Seeded synthetic sales of any size for load tests, generated in the tasks that write them."""

from __future__ import annotations

import datetime
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import ceil, col, count, floor, row_number, when

from tallyhouse.functions.dates import format_date
from tallyhouse.functions.draws import (
    DEFAULT_SEED,
    random_int,
    random_date,
    uniform_draw,
    weighted_choice,
)
from tallyhouse.functions.labels import format_padded_id
from tallyhouse.functions.money import from_cents, round_half_even
from tallyhouse.operators.columns import nan_to_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schema import PRODUCT_CATALOG, REP_ROSTER, SALES_COLUMNS

# Generator settings: date range (end exclusive), rows per customer, maximum quantity, and the
# null rate per column, which exercises the cleaning logic.
DATE_RANGE = (datetime.date(2023, 1, 1), datetime.date(2025, 12, 31))
ROWS_PER_CUSTOMER = 15
MAX_QUANTITY = 15
NULL_RATES = {"revenue": 0.008, "unit_price": 0.006, "product_name": 0.004}

_MAX_CHOICES = 10_000


@dataclass(frozen=True)
class Market:
    """Product catalog, sales roster and sampling weights for category, region and quantity."""

    catalog: DataFrame
    roster: DataFrame
    category_weights: Mapping[str, float]
    region_weights: Mapping[str, float]
    quantity_weights: Mapping[int, float]


def build_market_from_sales(
    sales_df: DataFrame, catalog_df: DataFrame, roster_df: DataFrame
) -> Market:
    """Build a market whose sampling weights are the frequencies observed in ``sales_df``."""
    quantities_df = sales_df.sparkSession.range(1, MAX_QUANTITY + 1).toDF("quantity")
    return Market(
        catalog_df,
        roster_df,
        count_frequencies(sales_df, catalog_df, "product_category"),
        count_frequencies(sales_df, roster_df, "region"),
        count_frequencies(sales_df, quantities_df, "quantity"),
    )


def count_frequencies(sales_df: DataFrame, allowed_df: DataFrame, column: str) -> dict:
    """Count sales rows per allowed value, falling back to equal weights if all counts are zero."""
    counts_df = (
        allowed_df.select(column)
        .distinct()
        .join(sales_df.groupBy(column).count(), column, "left")
    )
    weights = dict(counts_df.fillna(0).orderBy(column).take(_MAX_CHOICES + 1))
    if len(weights) > _MAX_CHOICES:
        raise ValueError(f"More than {_MAX_CHOICES} values of {column} to draw from")
    return weights if any(weights.values()) else dict.fromkeys(weights, 1)


def build_example_market(spark: SparkSession) -> Market:
    """Build a small example market for running the jobs without input data."""
    category_weights = {
        "Audio": 5,
        "Garden": 4,
        "Kitchen": 4,
        "Outdoor": 3,
        "Stationery": 3,
        "Games": 2,
    }
    region_weights = {"Coast": 6, "Highlands": 5, "Lakes": 4, "Plains": 4}
    catalog_rows = [
        (f"{category} Item {grade}", category, 4.0 * grade * tier, 9.0 * grade * tier)
        for category, tier in category_weights.items()
        for grade in range(1, 7)
    ]
    roster_rows = [
        (f"{region} Rep {rep_number}", region)
        for region, weight in region_weights.items()
        for rep_number in range(1, (weight + 1) // 2 + 1)
    ]
    return Market(
        spark.createDataFrame(catalog_rows, PRODUCT_CATALOG),
        spark.createDataFrame(roster_rows, REP_ROSTER),
        category_weights,
        region_weights,
        {quantity: 0.65**quantity for quantity in range(1, MAX_QUANTITY + 1)},
    )


def generate_sales(
    market: Market,
    num_rows: int,
    seed: int = DEFAULT_SEED,
    blank_rates: Mapping[str, float] = NULL_RATES,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Generate ``num_rows`` single-line orders, deterministic per seed for any partitioning."""
    if num_rows < 0 or rows_per_task < 1:
        raise ValueError(
            "The rows cannot be negative, and a task must make at least one"
        )

    def draw_uniform(salt: str) -> Column:
        return uniform_draw(seed, salt, "id")

    customer_number = (
        random_int(draw_uniform("customer"), math.ceil(num_rows / ROWS_PER_CUSTOMER))
        + 1
    )
    spark = market.catalog.sparkSession
    num_partitions = max(
        math.ceil(num_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    orders_df = spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        "id",
        format_padded_id("ORD", "id", 6).alias("order_id"),
        format_date(random_date(draw_uniform("date"), *DATE_RANGE)).alias("date"),
        format_padded_id("C", customer_number, 5).alias("customer_id"),
        weighted_choice(draw_uniform("category"), market.category_weights).alias(
            "product_category"
        ),
        weighted_choice(draw_uniform("region"), market.region_weights).alias("region"),
        weighted_choice(draw_uniform("quantity"), market.quantity_weights)
        .cast("long")
        .alias("quantity"),
    )
    orders_df = join_random_member(
        orders_df, market.catalog, "product_category", draw_uniform("product")
    )
    orders_df = join_random_member(
        orders_df, market.roster, "region", draw_uniform("salesperson")
    )
    price_cents = _sample_price_cents(draw_uniform("price"))
    priced_df = orders_df.withColumns(
        {
            "unit_price": from_cents(price_cents),
            "revenue": from_cents(price_cents * col("quantity")),
        }
    )
    return inject_nulls(priced_df, blank_rates, seed, identity=["id"]).select(
        *SALES_COLUMNS
    )


def join_random_member(
    df: DataFrame, members_df: DataFrame, join_key: str, uniform: Column
) -> DataFrame:
    """Join each row to one uniformly sampled row of ``members_df`` with the same ``join_key``."""
    member_index = (
        row_number().over(Window.partitionBy(join_key).orderBy(*members_df.columns)) - 1
    )
    member_lookup = Lookup(
        members_df.withColumn("_slot", member_index.cast("long")), [join_key, "_slot"]
    )
    count_lookup = Lookup(
        members_df.groupBy(join_key).agg(count("*").alias("_members")), [join_key]
    )
    indexed_df = count_lookup.attach(df).withColumn(
        "_slot", random_int(uniform, col("_members"))
    )
    return member_lookup.attach(indexed_df).drop("_slot", "_members")


def _sample_price_cents(uniform: Column) -> Column:
    # Round to six decimals first so floating-point error cannot shift the ceil or floor by a cent.
    min_cents = ceil(round_half_even(col("low_price") * 100, 6))
    max_cents = floor(round_half_even(col("high_price") * 100, 6))
    return min_cents + random_int(uniform, max_cents - min_cents + 1)


def inject_nulls(
    df: DataFrame,
    null_rates: Mapping[str, float] = NULL_RATES,
    seed: int = DEFAULT_SEED,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Randomly set values to null, independently for each column at its given rate.

    Sampling is determined by the seed and the ``identity`` columns (all columns by default), so
    duplicate rows remain identical.
    """
    if not all(0 <= rate <= 1 for rate in null_rates.values()):
        raise ValueError("Rates must lie between 0 and 1")
    identity = identity or df.columns
    masked_columns = {
        name: when(uniform_draw(seed, f"blank {name}", *identity) >= rate, col(name))
        for name, rate in null_rates.items()
    }
    return nan_to_null(df).withColumns(masked_columns)
