"""Churn prediction: the probability of no purchase within a horizon, based on purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from tallyhouse.functions.dates import days_between
from tallyhouse.models import repeat_buying
from tallyhouse.operators.lifecycle import filter_customer_sales, purchase_days
from tallyhouse.operators.summaries import max_sale_date
from tallyhouse.workspace import materialize


def predict_churn(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict churn as of ``horizon_days`` before the last sale, alongside the actual outcome.

    The `repeat_buying` model is fitted only to purchases up to that cutoff; ``churned`` is the
    holdout label for evaluation. The model learns from inter-purchase times rather than labelled
    periods, so it works for histories spanning anything from weeks to years.
    """
    days_before_cutoff = (
        days_between("date", max_sale_date(filter_customer_sales(sales))) - horizon_days
    )
    purchases = purchase_days(sales).select(
        "customer_id", days_before_cutoff.alias("days_ago")
    )
    is_training = col("days_ago") >= 0
    training_days_ago = when(is_training, col("days_ago"))
    customers = materialize(
        purchases.groupBy("customer_id")
        .agg(
            F.min(training_days_ago).alias("recency_days"),
            count(training_days_ago).alias("purchase_days"),
            bool_and(is_training).alias("churned"),
            (count(training_days_ago) - 1).alias("repeat_days"),
            (F.max(training_days_ago) - F.min(training_days_ago)).alias("tenure_days"),
            F.max(training_days_ago).alias("age_days"),
        )
        .filter(col("purchase_days") > 0)
    )
    return repeat_buying.predict_repeat_purchase(
        customers, repeat_buying.fit(customers), horizon_days
    ).select(
        "customer_id",
        "recency_days",
        "purchase_days",
        "churned",
        (1 - col("p_return")).alias("churn_probability"),
    )
