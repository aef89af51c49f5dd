"""Customer lifecycle analysis: acquisition, retention, churn and region changes.

Every operator first aggregates sales by customer and day or month. The date range then bounds
the number of rows per customer, so windows partitioned by customer are safe from skew, even for
a walk-in account with a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
    min_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.dates import (
    days_between,
    month_index_to_key,
    month_key_to_index,
)
from tallyhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.summaries import max_sale_date
from tallyhouse.operators.trends import fill_gaps


def filter_customer_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null ``customer_id``."""
    return sales.filter(all_not_null("customer_id"))


def purchase_days(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchase date."""
    return filter_customer_sales(sales).select("customer_id", "date").distinct()


def compute_growth_accounting(sales: DataFrame) -> DataFrame:
    """Count the active, new, retained, reactivated and lapsed customers per calendar month."""
    customer_months = (
        filter_customer_sales(sales).select("customer_id", "year_month").distinct()
    )
    counts = {"active_customers": count("*")} | {
        f"{status}_customers": count_if(col("status") == status)
        for status in ("new", "retained", "reactivated")
    }
    lapsed = _previous_month_value("active_customers") - col("retained_customers")
    return _aggregate_by_calendar_month(_add_status(customer_months), counts).select(
        "year_month", *counts, lapsed.alias("lapsed_customers")
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each calendar month's revenue change into five additive components."""
    customer_months = (
        filter_customer_sales(sales)
        .groupBy("customer_id", "year_month")
        .agg(sum_cents("revenue").alias("spend"))
        .transform(_add_status)
        .withColumn("before", lag("spend").over(_customer_month_window()))
    )

    def sum_for_status(status: str, cents: Column) -> Column:
        return sum_or_zero(when(col("status") == status, cents))

    spend_change = col("spend") - col("before")
    aggregates = {
        "total_revenue": F.sum("spend"),
        "new_revenue": sum_for_status("new", col("spend")),
        "reactivated_revenue": sum_for_status("reactivated", col("spend")),
        "expansion": sum_for_status("retained", greatest(spend_change, lit(0))),
        "contraction": sum_for_status("retained", least(spend_change, lit(0))),
    }
    monthly = _aggregate_by_calendar_month(
        customer_months,
        aggregates | {"carried": sum_for_status("retained", col("before"))},
    )
    return monthly.select(
        "year_month",
        *(from_cents(name).alias(name) for name in aggregates),
        from_cents(col("carried") - _previous_month_value("total_revenue")).alias(
            "lapsed_revenue"
        ),
    )


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _add_status(visits: DataFrame) -> DataFrame:
    month_gap = col("month") - lag("month").over(_customer_month_window())
    status = when(month_gap == 1, "retained").when(month_gap > 1, "reactivated")
    indexed = visits.withColumn("month", month_key_to_index("year_month"))
    return indexed.withColumn("status", status.otherwise("new"))


def _aggregate_by_calendar_month(
    visits: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    monthly = visits.groupBy("month").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return fill_gaps(monthly, "month", list(aggregates)).withColumn(
        "year_month", month_index_to_key("month")
    )


def _previous_month_value(col_name: str) -> Column:
    return lag(col_name, default=0).over(Window.orderBy("month"))


def compute_repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Summarize the days between each repeat customer's purchases and flag overdue customers.

    A customer is overdue when the time since their last purchase exceeds their longest gap.
    """
    previous_date = lag("date").over(Window.partitionBy("customer_id").orderBy("date"))
    days_since_last = days_between(
        "last_day", max_sale_date(filter_customer_sales(sales))
    )
    return (
        purchase_days(sales)
        .withColumn("gap", days_between(previous_date, "date"))
        .filter(all_not_null("gap"))
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            min_by("gap", "date").alias("first_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("date").alias("last_day"),
        )
        .withColumn("days_since_last", days_since_last)
        .withColumn("overdue", col("days_since_last") > col("max_gap_days"))
        .drop("last_day")
    )


def compute_second_purchase_survival(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to second purchase, by first-purchase year.

    Customers without a second purchase are right-censored at the last date in the data.
    """
    date_window = Window.partitionBy("customer_id").orderBy("date")
    end_date = coalesce("next_day", max_sale_date(filter_customer_sales(sales)))
    duration_counts = (
        purchase_days(sales)
        .withColumns(
            {
                "visit": row_number().over(date_window),
                "next_day": lead("date").over(date_window),
            }
        )
        .filter(col("visit") == 1)
        .withColumn("wait_days", days_between("date", end_date))
        .groupBy(year("date").cast("long").alias("cohort_year"), "wait_days")
        .agg(count("*").alias("customers"), count("next_day").alias("returned"))
    )
    cohort_window = Window.partitionBy("cohort_year")
    conditional_survival = 1 - col("returned") / col("at_risk")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("customers").over(cohort_window.orderBy(desc("wait_days")))
        )
        .filter(col("returned") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(cohort_window.orderBy("wait_days")),
        )
        .select("cohort_year", "wait_days", "at_risk", "returned", "survival")
    )


def compute_retention_by_entry_category(sales: DataFrame, days: int = 90) -> DataFrame:
    """Compute average lifetime value and repeat rate by entry category.

    The entry category has the highest revenue on a customer's first purchase date. The repeat
    rate is the share who bought again within ``days``, among customers observed at least that long.
    """
    customer_window = Window.partitionBy("customer_id")
    day_number = col("day_number")
    entry_sort_key = when(
        (day_number == 0) & all_not_null("product_category"),
        struct(-col("cents"), "product_category"),
    )
    customers = (
        filter_customer_sales(sales)
        .groupBy("customer_id", "date", "product_category")
        .agg(sum_cents("revenue").alias("cents"))
        .withColumn(
            "day_number", days_between(F.min("date").over(customer_window), "date")
        )
        .groupBy("customer_id")
        .agg(
            min_by("product_category", entry_sort_key).alias("entry_category"),
            F.sum("cents").alias("cents"),
            F.min("date").alias("first_day"),
            bool_or(day_number.between(1, days)).alias("came_back"),
        )
        .filter(all_not_null("entry_category"))
        .withColumn("mature", days_between("first_day", max_sale_date(sales)) >= days)
    )
    return (
        customers.groupBy("entry_category")
        .agg(
            count("*").alias("customers"),
            (from_cents(F.sum("cents")) / count("*")).alias("avg_lifetime_value"),
            count_if("mature").alias("mature_customers"),
            count_if(col("mature") & col("came_back")).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", try_divide("repeat_customers", "mature_customers"))
    )


def build_customer_region_history(sales: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each customer's purchase region.

    Each day is assigned the customer's most frequent region, with ties broken by region name.
    ``valid_to`` is exclusive, and null for the current version.
    """
    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy("date")
    dedup_window = customer_window.orderBy("date", desc("count"), "region")
    region_changed = ~col("region").eqNullSafe(lag("region").over(date_window))
    return (
        sales.filter(all_not_null("customer_id", "region"))
        .groupBy("customer_id", "date", "region")
        .count()
        .withColumn("outvoted", col("date").eqNullSafe(lag("date").over(dedup_window)))
        .filter(~col("outvoted"))
        .withColumn("moved", region_changed)
        .withColumn("version", count_if("moved").over(date_window))
        .groupBy("customer_id", "version", "region")
        .agg(F.min("date").alias("valid_from"), count("*").alias("purchase_days"))
        .withColumn(
            "valid_to", lead("valid_from").over(customer_window.orderBy("version"))
        )
        .select(
            "customer_id",
            "version",
            "region",
            "valid_from",
            "valid_to",
            "purchase_days",
        )
    )
