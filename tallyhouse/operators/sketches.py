"""Approximate aggregates from bounded-size, mergeable sketches, for when exact ones are too costly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.settings import SKETCH_TASKS

# 2 ** 14 registers take 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the count error is less than 0.04% of the total row count.
_FREQUENT_ITEM_COUNTERS = 10_000

# Per-task sketches for each region and month are merged into this many buckets before the final merge.
_NUM_MERGE_BUCKETS = 64


def build_reach_sketches(sales: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of customers and orders per region and month."""

    def build_sketch(col_name: str) -> Column:
        # Hash the ids because the sketch ignores empty strings, which are valid ids.
        return hll_sketch_agg(
            when(all_not_null(col_name), xxhash64(col_name)), _HLL_LG_CONFIG_K
        )

    return (
        sales.filter(all_not_null("region"))
        .withColumn("lot", spark_partition_id() % _NUM_MERGE_BUCKETS)
        .groupBy("region", "year_month", "lot")
        .agg(
            count("*").alias("row_count"),
            build_sketch("customer_id").alias("customers"),
            build_sketch("order_id").alias("orders"),
        )
        .transform(_merge_reach_sketches, "year_month")
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region for each month, each year and ``all``.

    Reads only the output of `build_reach_sketches`. A customer active in several months of a
    period is counted once.
    """
    periods = array("year_month", substring("year_month", 1, 4), lit("all"))
    return _merge_reach_sketches(
        sketches.withColumn("period", explode(periods)), "period"
    ).select(
        "region",
        "period",
        "row_count",
        hll_sketch_estimate("customers").alias("approx_customers"),
        hll_sketch_estimate("orders").alias("approx_orders"),
    )


def _merge_reach_sketches(sketches: DataFrame, period: str) -> DataFrame:
    return sketches.groupBy("region", period).agg(
        F.sum("row_count").alias("row_count"),
        hll_union_agg("customers").alias("customers"),
        hll_union_agg("orders").alias("orders"),
    )


def approx_median_prices(raw_sales: DataFrame) -> DataFrame:
    """Estimate each category's median price in a single pass, regardless of price cardinality."""
    return (
        _coalesce_input_splits(nan_to_null(raw_sales))
        .filter(all_not_null("product_category", "unit_price"))
        .groupBy("product_category")
        .agg(
            count("*").alias("priced_rows"),
            percentile_approx("unit_price", 0.5, _QUANTILE_ACCURACY).alias(
                "approx_median"
            ),
        )
    )


def approx_clv_quantiles(customers: DataFrame) -> DataFrame:
    """Estimate the 1st to 99th percentiles of customer lifetime value."""
    fractions = [pct / 100 for pct in range(1, 100)]
    estimates = percentile_approx(
        "customer_lifetime_value", fractions, _QUANTILE_ACCURACY
    )
    return (
        _coalesce_input_splits(customers)
        .agg(count("*").alias("customers"), estimates.alias("estimates"))
        .select("customers", posexplode("estimates").alias("index", "approx_value"))
        .select(
            (col("index").cast("long") + 1).alias("pct"), "customers", "approx_value"
        )
    )


def approx_heavy_customers(raw_sales: DataFrame, share: float = 0.004) -> DataFrame:
    """Find heavy hitters: customers with about ``share`` or more of the rows with a customer id.

    Builds a frequent-items sketch in a single pass, with no shuffle by customer. Customers more
    than 0.04 percentage points above or below ``share`` are always classified correctly.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("The share must lie between 0.001 and 1")
    most_frequent = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(math.ceil(2 / share)),
        lit(_FREQUENT_ITEM_COUNTERS),
    )
    return (
        _coalesce_input_splits(raw_sales)
        .filter(all_not_null("customer_id"))
        .agg(most_frequent.alias("candidates"), count("*").alias("total_rows"))
        .select(inline("candidates").alias("customer_id", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * share)
    )


def _coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce partitions so each task reads many input splits, without a shuffle.

    Each task builds a partial sketch, and a single task merges those of a group. Capping the
    task count keeps the number of partial sketches from growing with the data.
    """
    return df.coalesce(SKETCH_TASKS.of(df.sparkSession))
