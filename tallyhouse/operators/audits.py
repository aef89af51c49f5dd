"""Data quality checks on sales, and audits against the catalog, roster and summary tables."""

from __future__ import annotations

import functools
import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.dates import to_month_key
from tallyhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tallyhouse.operators import cleaning
from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.lookup import KeySet, Lookup
from tallyhouse.schema import PRODUCT_KEY, SALES_COLUMNS
from tallyhouse.workspace import materialize_with_metrics

# A month, file or day passes if each error type affects at most this percentage of its rows.
MAX_ERROR_PCT = 5
UNDATED = "undated"


class ReconciliationError(RuntimeError):
    """Raised when a summary table does not reconcile with the fact table."""


def within_error_threshold(
    error_cols: Sequence[str], total_col: str, max_pct: float
) -> Column:
    """Return true if no count in ``error_cols`` exceeds ``max_pct`` percent of ``total_col``."""
    return greatest(lit(0), *error_cols) * 100 <= col(total_col) * max_pct


def raw_month() -> Column:
    """Return the month key of a raw row, or `UNDATED` if it has no date."""
    return coalesce(to_month_key("date"), lit(UNDATED))


def _count_row_copies(raw_df: DataFrame) -> DataFrame:
    """Return each distinct sales row with its occurrence count as ``copies``."""
    return (
        cleaning.validate_sales(raw_df)
        .groupBy(*SALES_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return ``date`` and ``repeats`` for duplicate rows, comparing only rows that share a hash."""
    hashed_df = df.select(*SALES_COLUMNS, xxhash64(*SALES_COLUMNS).alias("row_hash"))
    duplicate_hashes_df = (
        hashed_df.groupBy("row_hash").count().filter("count > 1").select("row_hash")
    )
    counts_df = _count_row_copies(
        KeySet(duplicate_hashes_df, ["row_hash"]).candidates(hashed_df)
    )
    return counts_df.select("date", (col("copies") - 1).alias("repeats"))


def check_monthly_quality(
    raw_df: DataFrame, max_pct: float = MAX_ERROR_PCT
) -> DataFrame:
    """Count five types of error in each month of raw sales and flag the months that pass."""
    expected_revenue = col("quantity") * col("unit_price")
    error_checks = {
        "missing_keys": ~all_not_null("order_id", "customer_id"),
        "missing_prices": isnull("unit_price"),
        "bad_quantities": zeroifnull("quantity") == 0,
        "mismatches": F.abs(col("revenue") - expected_revenue) > 0.01,
    }
    sales_df = cleaning.validate_sales(raw_df)
    monthly_df = (
        sales_df.select(
            "date", *(check.alias(name) for name, check in error_checks.items())
        )
        .unionByName(_find_duplicate_rows(sales_df), allowMissingColumns=True)
        .groupBy(raw_month().alias("year_month"))
        .agg(
            count_if(isnull("repeats")).alias("row_count"),
            *(count_if(name).alias(name) for name in error_checks),
            sum_or_zero("repeats").alias("repeats"),
        )
    )
    within_threshold = within_error_threshold(
        [*error_checks, "repeats"], "row_count", max_pct
    )
    return monthly_df.withColumn(
        "passed", within_threshold & (col("year_month") != UNDATED)
    )


def find_order_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find orders with duplicate lines or conflicting dates, customers, regions or salespeople.

    Four distinct counts would shuffle five copies of every line. To avoid that, the few candidate
    orders are identified from hashes first, and only their lines are compared and counted exactly.
    """
    distinct_cols = {
        "date_count": "date",
        "customer_count": "customer_id",
        "region_count": "region",
        "salesperson_count": "salesperson",
    }
    lines_df = cleaning.validate_sales(raw_df).filter(all_not_null("order_id"))
    hashes = [
        when(isnotnull(name), xxhash64(name)).alias(name)
        for name in distinct_cols.values()
    ]
    is_candidate = greatest(
        F.max("count") > 1,
        *(F.min(name) != F.max(name) for name in distinct_cols.values()),
    )
    candidates_df = (
        lines_df.groupBy("order_id", xxhash64(*SALES_COLUMNS), *hashes)
        .count()
        .groupBy("order_id")
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )
    return (
        _count_row_copies(
            Lookup(candidates_df, ["order_id"]).attach(lines_df, "left_semi")
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(col("copies") - 1).alias("repeated_lines"),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
        .filter((col("repeated_lines") > 0) | (greatest(*distinct_cols) > 1))
    )


def compute_imputation_statistics(raw_df: DataFrame) -> DataFrame:
    """Return each category's fill values and the number of rows that need imputation."""
    fill_values = cleaning.FillValues(raw_df)
    null_counts_df = (
        nan_to_null(raw_df)
        .filter(all_not_null("product_category"))
        .groupBy("product_category")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("unit_price")).alias("missing_prices"),
            count_if(isnull("product_name")).alias("missing_names"),
        )
    )
    stats_df = (
        fill_values.learn()
        .attach(null_counts_df, "median_price")
        .withColumn(
            "fill_price", coalesce("median_price", lit(fill_values.overall_price))
        )
    )
    return fill_values.learn().attach(stats_df, "fill_name")


def audit_imputation(raw_df: DataFrame) -> DataFrame:
    """Return each incomplete row after imputation, with the source of each value."""
    fill_values = cleaning.FillValues(raw_df)
    is_incomplete = ~all_not_null(
        "order_id", "date", "product_name", "unit_price", "revenue"
    )
    source_cols = {
        "unit_price": "price_source",
        "product_name": "name_source",
        "revenue": "revenue_source",
    }

    def tag_source(df: DataFrame, column: str, step: str) -> DataFrame:
        source = coalesce(source_cols[column], when(all_not_null(column), step))
        return df.withColumn(source_cols[column], source)

    df = cleaning.validate_sales(raw_df).filter(is_incomplete)
    df = df.withColumns(
        {s: when(all_not_null(c), "given") for c, s in source_cols.items()}
    )
    df = tag_source(
        cleaning.fill_category_prices(df, fill_values), "unit_price", "category_median"
    )
    df = tag_source(
        cleaning.fill_remaining_prices(df, fill_values), "unit_price", "overall_median"
    )
    df = tag_source(
        cleaning.fill_product_names(df, fill_values), "product_name", "category_mode"
    )
    df = tag_source(cleaning.derive_revenue(df), "revenue", "derived")
    return cleaning.round_money(df).select(
        "order_id",
        "date",
        "product_category",
        "product_name",
        "unit_price",
        "revenue",
        *(coalesce(name, lit("none")).alias(name) for name in source_cols.values()),
        (~all_not_null("order_id", "date")).alias("dropped"),
    )


def price_alert() -> Column:
    """Return the alert type for a sale joined to the catalog, or null if there is no alert."""
    return (
        when(isnull("low_price"), "unlisted")
        .when(col("unit_price") < col("low_price"), "below_band")
        .when(col("unit_price") > col("high_price"), "above_band")
    )


def check_prices(sales_df: DataFrame, price_bands: Lookup) -> DataFrame:
    """Join sales with a non-null product key to price bands and add `price_alert` as ``alert``."""
    product_sales_df = nan_to_null(sales_df).filter(all_not_null(*PRODUCT_KEY))
    return price_bands.attach(product_sales_df).withColumn("alert", price_alert())


def audit_price_bands(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the sales outside the catalog price band for every sold or listed product."""
    band_alerts = ("below_band", "above_band")
    counts_df = (
        check_prices(raw_df, Lookup(catalog_df, PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("row_count"),
            *(count_if(col("alert") == name).alias(name) for name in band_alerts),
        )
    )
    status = when(isnull("low_price"), "unlisted").when(isnull("row_count"), "unsold")
    return counts_df.join(catalog_df, list(PRODUCT_KEY), "full").select(
        *PRODUCT_KEY,
        status.otherwise("listed").alias("status"),
        "low_price",
        "high_price",
        *(zeroifnull(name).alias(name) for name in ("row_count", *band_alerts)),
    )


def audit_territories(raw_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Count rows and orders outside the home region for each salesperson in the sales or roster."""
    home_regions_df = roster_df.select(
        "salesperson", col("region").alias("home_region")
    )
    is_out_of_region = col("region") != col("home_region")
    counts_df = (
        Lookup(home_regions_df, ["salesperson"])
        .attach(raw_df.filter(all_not_null("salesperson")))
        .groupBy("salesperson")
        .agg(
            count("*").alias("row_count"),
            count_if(is_out_of_region).alias("outside_rows"),
            count_distinct(when(is_out_of_region, col("order_id"))).alias(
                "outside_orders"
            ),
        )
    )
    return home_regions_df.join(counts_df, "salesperson", "full").fillna(0)


class SummarySpec(NamedTuple):
    """A summary table, its grouping keys in the fact table and its revenue column."""

    table: DataFrame
    keys: Sequence[str]
    revenue: str = "total_revenue"


def reconcile(facts_df: DataFrame, summaries: Mapping[str, SummarySpec]) -> DataFrame:
    """Return each summary's total revenue and the revenue it excludes because of null keys.

    Raises a `ReconciliationError` listing any summaries for which these two amounts do not sum to
    the fact table's revenue.
    """

    def build_null_key_metrics(name: str, keys: Sequence[str]) -> Column:
        has_null_key = ~all_not_null(*keys)
        return struct(
            lit(name).alias("summary"),
            count_if(has_null_key).alias("unassigned_rows"),
            sum_cents(when(has_null_key, col("revenue"))).alias("unassigned_revenue"),
            sum_cents("revenue").alias("fact_revenue"),
        )

    def aggregate_summary(name: str, spec: SummarySpec) -> DataFrame:
        return spec.table.agg(
            lit(name).alias("summary"),
            count("*").alias("summary_rows"),
            sum_cents(spec.revenue).alias("summary_revenue"),
            # Allow a tolerance, since doubles lose cent precision above roughly ten trillion.
            (sum_cents(F.abs(spec.revenue)) * 2 * sys.float_info.epsilon).alias(
                "leeway"
            ),
        )

    null_key_metrics = array(
        *(build_null_key_metrics(name, spec.keys) for name, spec in summaries.items())
    )
    unassigned_df = facts_df.agg(null_key_metrics.alias("losses")).select(
        inline("losses")
    )
    totals_df = functools.reduce(
        DataFrame.unionByName, (aggregate_summary(*item) for item in summaries.items())
    )
    is_mismatch = expr(
        "abs(summary_revenue + unassigned_revenue - fact_revenue) > leeway"
    )
    result_df, metrics = materialize_with_metrics(
        totals_df.join(unassigned_df, "summary"),
        off=collect_list(when(is_mismatch, col("summary"))),
    )
    if metrics["off"]:
        raise ReconciliationError(
            f"Out of balance: {', '.join(sorted(metrics['off']))}"
        )
    amount_cols = ("summary_revenue", "unassigned_revenue", "fact_revenue")
    return result_df.drop("leeway").withColumns(
        {name: from_cents(name) for name in amount_cols}
    )
