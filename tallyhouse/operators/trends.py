"""Sales trends: growth, year-over-year comparisons, rolling windows and monthly rankings.

The window functions here run on daily or monthly aggregates, never on individual sales rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    substring,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_key_to_index
from tallyhouse.functions.labels import growth_label
from tallyhouse.functions.money import (
    from_cents,
    growth_pct,
    money_sum,
    sum_cents,
    to_cents,
)
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.ranking import revenue_sort_order, get_top_n_per_group
from tallyhouse.operators.summaries import (
    add_growth,
    rank_salespeople,
    compute_monthly_revenue,
    summarize,
)
from tallyhouse.schema import PRODUCT_KEY


def fill_gaps(
    df: DataFrame,
    index_col: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    until: str | None = None,
) -> DataFrame:
    """Insert rows for gaps in the integer column ``index_col``, with all ``measures`` set to 0.

    Each series runs from its first row to its last, or to the value of the ``until`` column.
    Other columns are forward-filled from the preceding row.
    """
    next_index = lead(index_col).over(Window.partitionBy(*keys).orderBy(index_col))
    exploded = df.withColumn(
        "_end", coalesce(next_index - 1, until or index_col)
    ).withColumn("_step", explode(sequence(index_col, "_end")))
    is_observed = col("_step") == col(index_col)
    filled_measures = {
        name: when(is_observed, col(name)).otherwise(0) for name in measures
    }
    return exploded.withColumns({index_col: col("_step"), **filled_measures}).drop(
        "_end", "_step"
    )


def add_revenue_share(summary: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each row's fraction of its group's revenue, or null if that total is zero."""
    group_revenue = from_cents(
        F.sum(to_cents("total_revenue")).over(Window.partitionBy(*within))
    )
    return summary.withColumn("share", try_divide("total_revenue", group_revenue))


def compute_monthly_growth(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's monthly revenue, comparison month, growth rate and growth label."""
    previous_month = lag("year_month").over(
        Window.partitionBy(*keys).orderBy("year_month")
    )
    monthly = compute_monthly_revenue(sales, keys).withColumn(
        "previous_month", previous_month
    )
    return add_growth(monthly, keys).withColumn(
        "growth_label", growth_label("mom_growth_pct")
    )


def compute_year_over_year(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each group's monthly and year-to-date revenue with the same period a year earlier."""
    monthly = compute_monthly_revenue(sales, keys).withColumns(
        {
            "month": month_key_to_index("year_month"),
            "year": substring("year_month", 1, 4).cast("long"),
            "cents": to_cents("total_revenue"),
        }
    )
    month_window = Window.partitionBy(*keys).orderBy("month")
    year_window = Window.partitionBy(*keys).orderBy("year")

    def compute_ytd_revenue(years_back: int) -> Column:
        cumulative_window = month_window.rangeBetween(
            Window.unboundedPreceding, -12 * years_back
        )
        prior_years_window = year_window.rangeBetween(
            Window.unboundedPreceding, -years_back - 1
        )
        cents = [
            coalesce(F.sum("cents").over(window), lit(0))
            for window in (cumulative_window, prior_years_window)
        ]
        return from_cents(cents[0] - cents[1])

    prior_year_revenue = from_cents(
        F.sum("cents").over(month_window.rangeBetween(-12, -12))
    )
    return monthly.select(
        *keys,
        "year_month",
        "total_revenue",
        prior_year_revenue.alias("prior_year_revenue"),
        growth_pct("total_revenue", prior_year_revenue).alias("yoy_growth_pct"),
        compute_ytd_revenue(0).alias("ytd_revenue"),
        compute_ytd_revenue(1).alias("prior_ytd_revenue"),
    )


def compute_price_volume_mix(sales: DataFrame) -> DataFrame:
    """Decompose each category's like-for-like revenue change into price, volume and mix effects.

    Like-for-like products have positive net units in both the current and prior calendar month.
    The volume effect is the change in units at the prior month's average price, the mix effect is
    the shift between lower- and higher-priced products, and the price effect is the remainder.
    """
    prior_month_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(month_key_to_index("year_month"))
        .rangeBetween(-1, -1)
    )
    lag_columns = {"units_before": "total_units", "revenue_before": "total_revenue"}
    products = (
        summarize(sales, [*PRODUCT_KEY, "year_month"], list(lag_columns.values()))
        .filter(col("total_units") > 0)
        .withColumns(
            {
                name: F.max(source_col).over(prior_month_window)
                for name, source_col in lag_columns.items()
            }
        )
        .filter(all_not_null("units_before"))
    )
    prior_revenue = money_sum("revenue_before")
    current_revenue = money_sum("total_revenue")
    revenue_at_prior_avg_price = (
        prior_revenue * F.sum("total_units") / F.sum("units_before")
    )
    revenue_at_prior_prices = F.sum(
        col("revenue_before") * col("total_units") / col("units_before")
    )
    return products.groupBy("product_category", "year_month").agg(
        count("*").alias("products"),
        prior_revenue.alias("revenue_before"),
        current_revenue.alias("total_revenue"),
        (revenue_at_prior_avg_price - prior_revenue).alias("volume_effect"),
        (revenue_at_prior_prices - revenue_at_prior_avg_price).alias("mix_effect"),
        (current_revenue - revenue_at_prior_prices).alias("price_effect"),
    )


def compute_rolling_kpis(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute trailing ``days``-day revenue and exact distinct orders and customers for each day.

    To avoid exploding rows into every window they belong to, each id adds 1 on the day it enters
    the window and subtracts 1 ``days`` after it was last seen. A running sum totals these deltas.
    """
    if days < 1:
        raise ValueError("The window must span at least one day")
    sales_with_day = sales.withColumn("day", unix_date("date"))
    daily = sales_with_day.groupBy("day").agg(sum_cents("revenue").alias("cents"))
    calendar = fill_gaps(daily, "day", ["cents"])
    for id_col in ("order_id", "customer_id"):
        calendar = calendar.join(
            _compute_distinct_count_deltas(sales_with_day, id_col, days), "day", "left"
        )
    day_window = Window.orderBy("day")
    return calendar.select(
        date_from_unix_date("day").alias("as_of_date"),
        from_cents("cents").alias("day_revenue"),
        from_cents(F.sum("cents").over(day_window.rowsBetween(1 - days, 0))).alias(
            f"revenue_{days}d"
        ),
        F.sum(zeroifnull("order_id_change")).over(day_window).alias(f"orders_{days}d"),
        F.sum(zeroifnull("customer_id_change"))
        .over(day_window)
        .alias(f"customers_{days}d"),
    )


def _compute_distinct_count_deltas(df: DataFrame, id_col: str, days: int) -> DataFrame:
    """Compute the daily net change in the distinct count of ``id_col`` in the rolling window."""
    next_seen_day = lead("day").over(Window.partitionBy(id_col).orderBy("day"))
    intervals = (
        df.filter(all_not_null(id_col))
        .select(id_col, "day")
        .distinct()
        .withColumn("end", least(col("day") + days, next_seen_day))
    )
    deltas = stack(lit(2), "day", lit(1), "end", lit(-1)).alias("day", "change")
    return (
        intervals.select(deltas)
        .groupBy("day")
        .agg(F.sum("change").alias(f"{id_col}_change"))
    )


def rank_salespeople_by_month(sales: DataFrame) -> DataFrame:
    """Rank salespeople within each month, with their rank change from the prior calendar month."""
    totals = summarize(
        sales, ["year_month", "salesperson"], ["total_revenue", "order_count"]
    )
    prior_month_window = (
        Window.partitionBy("salesperson")
        .orderBy(month_key_to_index("year_month"))
        .rangeBetween(-1, -1)
    )
    return (
        rank_salespeople(totals, within=["year_month"])
        .withColumn("previous_rank", F.max("rank").over(prior_month_window))
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def get_top_products_by_region_month(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue per region and month, with their revenue share."""
    group_keys = ["region", "year_month"]
    products = (
        sales.filter(all_not_null("region"))
        .groupBy(*group_keys, *PRODUCT_KEY)
        .agg(money_sum("revenue").alias("total_revenue"))
        .transform(add_revenue_share, group_keys)
        .filter(all_not_null(*PRODUCT_KEY))
    )
    top_products = get_top_n_per_group(
        products, n, revenue_sort_order(*PRODUCT_KEY), group_keys
    )
    return top_products.select(
        *group_keys, "position", *PRODUCT_KEY, "total_revenue", "share"
    )
