"""Revenue leakage from discounts and returns, which the net totals in the summaries hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.dates import days_between, parse_date
from tallyhouse.functions.money import (
    from_cents,
    money_sum,
    sum_cents,
    sum_or_zero,
    to_cents,
)
from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.profiling import harmonize_labels
from tallyhouse.schema import PRODUCT_KEY

_CUSTOMER_PRODUCT_KEY = ("customer_id", *PRODUCT_KEY)


def audit_discounts(raw_df: DataFrame) -> DataFrame:
    """Measure how often and by how much each salesperson bills below quantity times price.

    Only raw sales with a non-null price and revenue are included, since imputed prices would
    produce false discounts. A difference of one cent is treated as rounding error.
    """
    list_cents = to_cents(col("quantity") * col("unit_price"))
    shortfall = list_cents - to_cents("revenue")
    discount = when(shortfall > 1, shortfall)
    return (
        nan_to_null(raw_df)
        .filter(
            all_not_null("salesperson", "unit_price", "revenue") & (col("quantity") > 0)
        )
        .groupBy("salesperson")
        .agg(
            count("*").alias("row_count"),
            count(discount).alias("discounted_rows"),
            from_cents(F.sum(list_cents)).alias("list_value"),
            from_cents(sum_or_zero(discount)).alias("discount_value"),
        )
        .withColumn("discount_rate", try_divide("discount_value", "list_value"))
    )


def match_returns(sales_df: DataFrame) -> DataFrame:
    """Match each day's returns of a product to the customer's purchases on or before that day.

    ``purchased_on`` is the latest such purchase. ``status`` is ``no_purchase`` if there is none,
    ``over_returned`` if cumulative returns exceed cumulative purchases, and otherwise ``matched``.

    This is an as-of join implemented with a window. Purchases and returns are aggregated by day
    first, so each customer and product partition has at most one row per day.
    """
    quantity = col("quantity")
    return_keys = Lookup(
        sales_df.filter(quantity < 0).select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
    )
    daily_df = (
        return_keys.attach(sales_df, "left_semi")
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "date")
        .agg(
            F.sum(quantity).alias("net_units"),
            bool_or(quantity > 0).alias("bought"),
            F.sum(when(quantity < 0, -quantity)).alias("returned_units"),
            money_sum(when(quantity < 0, -col("revenue"))).alias("refund"),
        )
    )
    cumulative_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEY).orderBy("date")
    purchased_on = F.max(when(col("bought"), col("date"))).over(cumulative_window)
    status = (
        when(isnull("purchased_on"), "no_purchase")
        .when(col("held") < 0, "over_returned")
        .otherwise("matched")
    )
    return (
        daily_df.withColumns(
            {
                "purchased_on": purchased_on,
                "held": F.sum("net_units").over(cumulative_window),
            }
        )
        .filter(all_not_null("returned_units"))
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            col("date").alias("returned_on"),
            "returned_units",
            "refund",
            "purchased_on",
            days_between("purchased_on", "date").alias("days_to_return"),
            status.alias("status"),
        )
    )


def match_return_slips(sales_df: DataFrame, slips_df: DataFrame) -> DataFrame:
    """Match return slips, which have no order ID, to the customer's purchases.

    ``purchased_on`` is the latest purchase of the product on or before the slip's date, after
    normalizing product labels. ``status`` is ``unusable`` if the slip has a missing value or no
    returned units, ``no_purchase`` if there is no such purchase, ``over_returned`` if that day's
    returns exceed the customer's remaining units, and otherwise ``matched``. Only matched slips
    have a ``refund``, based on the mean price billed on the purchase date.

    Returns recorded in the sales data also reduce the remaining units. Excess returns are not
    carried forward against later purchases. Redelivered slips are deduplicated.
    """
    parsed_df = slips_df.withColumn("date", parse_date("date"))
    deduped_df = parsed_df.select(
        "return_id", *_CUSTOMER_PRODUCT_KEY, "date", "quantity"
    ).distinct()
    lines_df = sales_df.select(*_CUSTOMER_PRODUCT_KEY, "date", "quantity", "revenue")
    transactions_df = harmonize_labels(
        deduped_df.unionByName(lines_df, allowMissingColumns=True), PRODUCT_KEY
    )

    is_slip = all_not_null("return_id")
    is_valid_slip = (
        is_slip
        & all_not_null(*_CUSTOMER_PRODUCT_KEY, "date", "quantity")
        & (col("quantity") < 0)
    )
    slip_keys = Lookup(
        transactions_df.filter(is_valid_slip).select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
    )
    daily_df = _aggregate_daily_returns(
        slip_keys.attach(transactions_df.filter(is_valid_slip | ~is_slip), "left_semi")
    )

    purchased_on = when(is_valid_slip, col("purchase.date"))
    status = (
        when(~is_valid_slip, "unusable")
        .when(isnull("purchase"), "no_purchase")
        .when(col("exceeds_holding"), "over_returned")
        .otherwise("matched")
    )
    refund_cents = rint(
        try_divide(-col("quantity") * col("purchase.cents"), "purchase.units")
    )
    joined_df = Lookup(daily_df, [*_CUSTOMER_PRODUCT_KEY, "date"]).attach(
        transactions_df.filter(is_slip)
    )
    return joined_df.select(
        "return_id",
        *_CUSTOMER_PRODUCT_KEY,
        col("date").alias("returned_on"),
        (-col("quantity")).alias("returned_units"),
        purchased_on.alias("purchased_on"),
        days_between(purchased_on, "date").alias("days_to_return"),
        when(status == "matched", from_cents(refund_cents)).alias("refund"),
        status.alias("status"),
    )


def _aggregate_daily_returns(transactions_df: DataFrame) -> DataFrame:
    """Return the latest ``purchase`` and an over-return flag per customer, product and slip date.

    Transactions are aggregated by day first, so each window partition has at most one row per day.
    """
    is_purchase = col("quantity") > 0
    daily_df = transactions_df.groupBy(*_CUSTOMER_PRODUCT_KEY, "date").agg(
        count("return_id").alias("slips"),
        sum_or_zero("quantity").alias("net_units"),
        F.sum(when(is_purchase, col("quantity"))).alias("units"),
        sum_cents(when(is_purchase, col("revenue"))).alias("cents"),
    )
    cumulative_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEY).orderBy("date")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    purchase = when(all_not_null("units"), struct("date", "units", "cents"))
    # Returns exceed a balance clamped at zero exactly when the unclamped balance reaches a new
    # minimum below zero.
    is_new_minimum = col("balance") < least(
        lit(0), F.min("balance").over(preceding_window)
    )
    return (
        daily_df.withColumn("balance", F.sum("net_units").over(cumulative_window))
        .withColumns(
            {
                "purchase": F.max(purchase).over(cumulative_window),
                "exceeds_holding": is_new_minimum,
            }
        )
        .filter("slips > 0")
        .select(*_CUSTOMER_PRODUCT_KEY, "date", "purchase", "exceeds_holding")
    )
