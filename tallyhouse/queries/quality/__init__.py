"""Profiling, audits and data quality gates for the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audits, leakage, profiling
from tallyhouse.operators.cleaning import validate_sales, clean_sales
from tallyhouse.plans import gates
from tallyhouse.sources.inputs import read_input, read_sales


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and missing values for each of the ten sales columns."""
    return profiling.profile_nulls(read_sales(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct category, product name, region and salesperson."""
    return profiling.count_distinct_values(read_sales(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first three raw rows."""
    return profiling.preview_rows(read_sales(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label spelling variants that split a group, along with the canonical spelling."""
    return profiling.find_label_variants(read_sales(spark, data_dir))


def harmonized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw sales labels to their canonical spelling so that variants group together."""
    return profiling.harmonize_labels(validate_sales(read_sales(spark, data_dir)))


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that summaries double-count because of duplicate or conflicting lines."""
    return audits.find_order_conflicts(read_sales(spark, data_dir))


def price_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales outside the catalog's price bands, plus unlisted and unsold products."""
    catalog_df = read_input(spark, data_dir, "product_catalog")
    return audits.audit_price_bands(read_sales(spark, data_dir), catalog_df)


def territory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salespeople who sell outside their region, are not on the roster or have no sales."""
    roster_df = read_input(spark, data_dir, "rep_roster")
    return audits.audit_territories(read_sales(spark, data_dir), roster_df)


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salesperson's discounts relative to list value."""
    return leakage.audit_discounts(read_sales(spark, data_dir))


def matched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original purchase, or flag it as unmatched."""
    return leakage.match_returns(clean_sales(read_sales(spark, data_dir)))


def returns_desk_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return slip to its purchase and refund, or report why it is unmatched."""
    return_slips_df = read_input(spark, data_dir, "sales_returns")
    return leakage.match_return_slips(
        clean_sales(read_sales(spark, data_dir)), return_slips_df
    )
