"""Queries for monthly cohorts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.operators import cohorts
from tallyhouse.operators.cleaning import (
    clean_sales,
    clean_sales_without_imputation,
    priced_sales,
)
from tallyhouse.plans import reports
from tallyhouse.sources.inputs import read_sales


def _load_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales_without_imputation(read_sales(spark, data_dir))


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort, defined as the month of their first purchase."""
    return cohorts.get_first_purchase_months(_load_dated_sales(spark, data_dir))


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned sale with its cohort month and activity month."""
    return cohorts.assign_cohorts(clean_sales(read_sales(spark, data_dir)))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers in each cohort."""
    return cohorts.compute_cohort_sizes(_load_dated_sales(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts by cohort and month, omitting months with no activity."""
    return cohorts.compute_cohort_activity(_load_dated_sales(spark, data_dir)).filter(
        isnotnull("cohort_month")
    )


def sized_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `cohort_activity` joined with cohort sizes."""
    return cohorts.add_cohort_size(
        cohort_activity(spark, data_dir), cohort_sizes(spark, data_dir)
    )


def retention_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate matrix in long format, including zeros, with cohort sizes."""
    matrices = cohorts.RetentionMatrices(_load_dated_sales(spark, data_dir))
    cells = cohorts.unpivot_matrix(matrices.rates(), "retention_rate", "double")
    return cohorts.add_cohort_size(cells, matrices.counts())


def cohort_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count matrix in long format, with cohort age by position and calendar months."""
    count_matrix = cohorts.RetentionMatrices(
        _load_dated_sales(spark, data_dir)
    ).counts()
    return cohorts.add_cohort_age(
        cohorts.unpivot_matrix(count_matrix, "active_customers", "long")
    )


def retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention over its first 12 months, with one column per month of age."""
    sales = _load_dated_sales(spark, data_dir).filter(isnotnull("customer_id"))
    return cohorts.build_retention_triangle(sales)


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per customer by cohort and month."""
    return cohorts.compute_cohort_value_curve(priced_sales(read_sales(spark, data_dir)))


def cohort_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed cohort activity and the values fitted from cohort and shared age effects."""
    sales = _load_dated_sales(spark, data_dir).filter(isnotnull("customer_id"))
    return cohorts.fit_cohort_age_effects(sales)
