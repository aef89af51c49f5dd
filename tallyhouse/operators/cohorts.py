"""Cohorts: customers grouped by the month of their first purchase, and how they come back.

Sales are first reduced to one row per customer and month. After that even the largest account
has no more rows than there are months, so a window by customer cannot be skewed. The matrices
have one cell per cohort and month and do not grow with the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_arrays,
    product,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_key_to_index, to_month_key
from tallyhouse.functions.money import (
    from_cents,
    round_half_even,
    sum_cents,
    sum_or_zero,
)
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.trends import fill_gaps
from tallyhouse.workspace import materialize_with_metrics


def get_first_purchase_months(sales: DataFrame) -> DataFrame:
    """Each customer's ``cohort_month``."""
    # The least date, unlike the least month key, can be found by a hash aggregate.
    first_day = F.min("date")
    return (
        sales.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(to_month_key(first_day).alias("cohort_month"))
    )


def assign_cohorts(sales: DataFrame) -> DataFrame:
    """Tag every sale with its customer's ``cohort_month`` and its own ``activity_month``."""
    cohorts = Lookup(get_first_purchase_months(sales), ["customer_id"])
    tagged = cohorts.attach_to_many(sales.drop("month"))
    return tagged.withColumn("activity_month", col("year_month"))


def compute_cohort_sizes(sales: DataFrame) -> DataFrame:
    """The number of customers in each cohort."""
    cohorts = get_first_purchase_months(sales).groupBy("cohort_month")
    return cohorts.agg(count("*").alias("cohort_size"))


def add_cohort_size(cells: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Look up each cell's ``cohort_size`` in a table with one row per cohort."""
    return cells.join(cohorts.select("cohort_month", "cohort_size"), "cohort_month")


def compute_cohort_activity(sales: DataFrame, **amounts: Column) -> DataFrame:
    """``active_customers`` per cohort and month, and the sums of any per-customer ``amounts``.

    Sales without a customer appear under a null cohort, so that every month with sales is there.
    """
    first_month = F.min("year_month").over(Window.partitionBy("customer_id"))
    if amounts:
        named = [amount.alias(name) for name, amount in amounts.items()]
        visits = sales.groupBy("customer_id", "year_month").agg(*named)
    else:
        visits = sales.select("customer_id", "year_month").distinct()
    return (
        visits.withColumn(
            "cohort_month", when(all_not_null("customer_id"), first_month)
        )
        .groupBy("cohort_month", col("year_month").alias("activity_month"))
        .agg(
            count("*").alias("active_customers"),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )


def add_retention(activity: DataFrame) -> DataFrame:
    """Add ``cohort_size`` and ``retention_rate``, with four decimals, to each cohort's cells."""
    # The whole cohort is active in its own month, so its fullest cell is its size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    rate = round_half_even(col("active_customers") / col("cohort_size"), 4)
    cells = activity.filter(all_not_null("cohort_month")).withColumn(
        "cohort_size", size
    )
    return cells.withColumn("retention_rate", rate)


class RetentionMatrices:
    """The two wide tables with one row per cohort and one column per month that has sales."""

    def __init__(self, sales: DataFrame) -> None:
        activity, seen = materialize_with_metrics(
            compute_cohort_activity(sales), months=collect_set("activity_month")
        )
        self._cells = add_retention(activity)
        self._months = sorted(seen["months"])

    def counts(self) -> DataFrame:
        """Active customers, followed by ``cohort_size``."""
        wide = self._pivot("active_customers")
        return wide.select("cohort_month", *self._months, "cohort_size")

    def rates(self) -> DataFrame:
        """Active customers as a fraction of the cohort."""
        return self._pivot("retention_rate").drop("cohort_size")

    def _pivot(self, value: str) -> DataFrame:
        cohorts = self._cells.groupBy("cohort_month", "cohort_size")
        return cohorts.pivot("activity_month", self._months).agg(F.max(value)).fillna(0)


def unpivot_matrix(matrix: DataFrame, value: str, value_type: str) -> DataFrame:
    """A wide retention table as one row per cell, whatever month columns it has."""
    fixed = [name for name in matrix.columns if name in ("cohort_month", "cohort_size")]
    months = [name for name in matrix.columns if name not in fixed]
    by_month = map_from_arrays(
        lit(months).cast("array<string>"), array(*months).cast(f"array<{value_type}>")
    )
    return matrix.select(
        fixed[0], explode(by_month).alias("activity_month", value), *fixed[1:]
    )


def add_cohort_age(cells: DataFrame) -> DataFrame:
    """Add two measures of age to all the cells of a matrix.

    ``cohort_age`` is the cell's column number minus its row number. ``months_since_first`` goes
    by the calendar. They part ways after a month without sales or without new customers.
    """

    def position(month: str) -> Column:
        return dense_rank().over(Window.orderBy(month)).cast("long")

    return cells.withColumns(
        {
            "cohort_age": position("activity_month") - position("cohort_month"),
            "months_since_first": _cohort_age_at("activity_month"),
        }
    )


def build_retention_triangle(sales: DataFrame, months: int = 12) -> DataFrame:
    """Each cohort's retention by age in columns ``m01`` on; null for ages it has not reached."""

    def rate(age: int) -> Column:
        active = when(col("months_since_first") == age, col("active_customers"))
        return when(
            col("greatest_age") >= age, sum_or_zero(active) / col("cohort_size")
        )

    return (
        _add_age_columns(compute_cohort_activity(sales))
        .groupBy("cohort_month", "cohort_size", "greatest_age")
        .agg(*(rate(age).alias(f"m{age:02d}") for age in range(1, months + 1)))
        .drop("greatest_age")
    )


def compute_cohort_value_curve(sales: DataFrame) -> DataFrame:
    """How each cohort's revenue per customer builds up, for every month since it began."""
    activity = compute_cohort_activity(sales, cents=sum_cents("revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_first")
    cumulative = from_cents(F.sum("cents").over(so_far))
    return _fill_age_gaps(activity, "cents").select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        from_cents("cents").alias("revenue"),
        cumulative.alias("cumulative_revenue"),
        (cumulative / col("cohort_size")).alias("value_per_customer"),
    )


def fit_cohort_age_effects(sales: DataFrame) -> DataFrame:
    """Fit activity after the first month as a cohort factor times an age factor.

    The fit keeps the total of every cohort and of every age. Scaling to these totals in turn
    only approaches it, but as each cohort is seen up to some age the limit has a closed form,
    that of the chain ladder method. An age takes its ``share`` of all activity up to that age,
    among the cohorts that have reached it. Each cohort's total is dealt out by these shares
    from its greatest age downward.
    """
    cohort = Window.partitionBy("cohort_month")
    age = Window.partitionBy("months_since_first")
    upward = cohort.orderBy("months_since_first")
    greater_ages = cohort.orderBy(desc("months_since_first")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    active = F.sum("active_customers")
    share = coalesce(try_divide(active.over(age), F.sum("so_far").over(age)), lit(0.0))
    left_over = coalesce(product(1 - col("share")).over(greater_ages), lit(1.0))
    fitted = active.over(cohort) * left_over * col("share")
    return (
        _fill_age_gaps(compute_cohort_activity(sales), "active_customers")
        .filter(col("months_since_first") >= 1)
        .withColumn("so_far", active.over(upward))
        .withColumn("share", share)
        .select(
            "cohort_month",
            "months_since_first",
            "cohort_size",
            "active_customers",
            fitted.alias("fitted_customers"),
            (fitted / col("cohort_size")).alias("fitted_rate"),
        )
    )


def _cohort_age_at(month: str) -> Column:
    return month_key_to_index(month) - month_key_to_index("cohort_month")


def _add_age_columns(activity: DataFrame) -> DataFrame:
    """The cells with their age, and the age of their cohort in the last month with sales."""
    dated = activity.withColumn(
        "last_month", F.max("activity_month").over(Window.partitionBy())
    )
    return add_retention(dated).withColumns(
        {
            "months_since_first": _cohort_age_at("activity_month"),
            "greatest_age": _cohort_age_at("last_month"),
        }
    )


def _fill_age_gaps(activity: DataFrame, measure: str) -> DataFrame:
    cells = _add_age_columns(activity)
    return fill_gaps(
        cells, "months_since_first", [measure], ["cohort_month"], until="greatest_age"
    )
