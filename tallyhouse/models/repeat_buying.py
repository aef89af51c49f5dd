"""Predict purchases and revenue per customer with the BG/NBD model.

In the model (Fader, Hardie and Lee, 2005), each customer buys at a constant rate, distributed
across customers as Gamma(r, alpha), and churns after any repeat purchase with a probability
distributed as Beta(a, b). Time is in days, and all orders on the same day count as one purchase.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exp,
    expr,
    from_json,
    inline,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
)

from tallyhouse.functions.dates import days_between
from tallyhouse.models.newton import maximize
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.summaries import summarize_customers_to_date
from tallyhouse.workspace import materialize


class ModelParameters(NamedTuple):
    """BG/NBD parameters: Gamma(r, alpha) purchase rate and Beta(a, b) churn probability."""

    r: float
    alpha: float
    a: float
    b: float


def build_purchase_histories(sales: DataFrame) -> DataFrame:
    """Return each customer's BG/NBD input features and mean revenue per purchase."""
    measures = ["purchase_days", "first_day", "total_revenue"]
    return summarize_customers_to_date(sales, measures).select(
        "customer_id",
        (col("purchase_days") - 1).alias("repeat_days"),
        days_between("first_day", "last_day").alias("tenure_days"),
        days_between("first_day", "today").alias("age_days"),
        (col("total_revenue") / col("purchase_days")).alias("avg_day_revenue"),
    )


def predict_lifetime_value(sales: DataFrame, days: int = 90) -> DataFrame:
    """Fit the model and predict each customer's purchases and revenue over the next ``days``."""
    histories = build_purchase_histories(sales)
    predictions = predict(histories, fit(histories), days)
    revenue = col("expected_purchases") * col("avg_day_revenue")
    return predictions.withColumn("expected_revenue", revenue)


def fit(histories: DataFrame) -> ModelParameters | None:
    """Return the maximum likelihood parameters, or None if there are no repeat purchases.

    Customers with identical histories are grouped into one weighted row. Each optimizer step is
    then a single aggregation over those rows, returning one value per candidate parameter set.
    """
    history_cols = ["repeat_days", "tenure_days", "age_days"]
    history_counts = histories.groupBy(*history_cols).agg(count("*").alias("weight"))
    # The grouped histories are small but CPU-intensive, so repartition to use all cores.
    num_partitions = histories.sparkSession.sparkContext.defaultParallelism
    weighted_histories = materialize(
        history_counts.repartition(num_partitions, *history_cols)
    )
    # Safe to collect: one row per purchase count, bounded by the number of days in the data.
    by_repeats = weighted_histories.groupBy("repeat_days").agg(
        F.sum("weight"), F.sum(col("weight") * col("age_days"))
    )
    repeats, customer_counts, observed_days = (
        np.array(by_repeats.collect(), np.int64).reshape(-1, 3).T
    )
    if not repeats.any():
        return None
    exceedance_counts = customer_counts.sum() - np.cumsum(
        np.bincount(repeats, customer_counts)
    )

    def compute_log_likelihoods(log_parameters: np.ndarray) -> np.ndarray:
        candidates = [
            ModelParameters(*values) for values in np.exp(log_parameters).tolist()
        ]
        count_terms = [
            _count_log_likelihood(candidate, exceedance_counts)
            for candidate in candidates
        ]
        return count_terms + _timing_log_likelihoods(weighted_histories, candidates)

    days_per_purchase = observed_days.sum() / (repeats @ customer_counts)
    initial_point = np.log([1.0, days_per_purchase, 1.0, math.e])
    return ModelParameters(
        *np.exp(maximize(compute_log_likelihoods, initial_point)).tolist()
    )


def predict(
    histories: DataFrame, parameters: ModelParameters | None, days: int = 90
) -> DataFrame:
    """Add ``p_alive`` and the ``expected_purchases`` in the next ``days``."""
    if parameters is None:
        return histories.withColumns(
            {"p_alive": lit(1.0), "expected_purchases": lit(0.0)}
        )
    parameter_cols = _parameters_to_columns(parameters)
    # Sum the series once per distinct key; the date range bounds the number of keys.
    join_keys = ["repeat_days", "age_days"]
    expected_if_alive = (
        histories.select(*join_keys)
        .distinct()
        .withColumns(parameter_cols)
        .select(*join_keys, _expected_purchases_if_alive(days).alias("if_alive"))
    )
    return (
        Lookup(expected_if_alive, join_keys)
        .attach(histories.withColumns(parameter_cols))
        .withColumn("p_alive", _alive_probability())
        .withColumn("expected_purchases", col("p_alive") * col("if_alive"))
        .drop("if_alive", *parameter_cols)
    )


def predict_repeat_purchase(
    histories: DataFrame, parameters: ModelParameters | None, days: int
) -> DataFrame:
    """Add ``p_return``, the probability of at least one purchase in the next ``days``."""
    if parameters is None:
        return histories.withColumn("p_return", lit(0.0))
    p_purchase_if_alive = expr(
        f"-expm1(-(r + repeat_days) * log1p({days} / (alpha + age_days)))"
    )
    return (
        histories.withColumns(_parameters_to_columns(parameters))
        .withColumn("p_return", _alive_probability() * p_purchase_if_alive)
        .drop(*ModelParameters._fields)
    )


def _parameters_to_columns(parameters: ModelParameters) -> dict[str, Column]:
    return {name: lit(value) for name, value in parameters._asdict().items()}


def _count_log_likelihood(
    parameters: ModelParameters, exceedance_counts: np.ndarray
) -> float:
    """Return the log-likelihood's gamma and beta terms, which depend only on purchase counts.

    ``exceedance_counts[k]`` is the number of customers with more than ``k`` repeat purchases.
    """
    r, _, a, b = parameters
    k = np.arange(len(exceedance_counts))
    return exceedance_counts @ (np.log(r + k) - np.log1p(a / (b + k)))


def _timing_log_likelihoods(
    weighted_histories: DataFrame, candidates: list[ModelParameters]
) -> np.ndarray:
    """Return each candidate's time-dependent log-likelihood terms, summed over all customers."""
    grid = from_json(
        lit(
            json.dumps([{"index": i, **c._asdict()} for i, c in enumerate(candidates)])
        ),
        "array<struct<index: int, r: double, alpha: double, a: double, b: double>>",
    )
    term = expr("""
        greatest(gone, 0) + log1p(exp(-abs(gone)))
        - r * log1p(age_days / alpha) - repeat_days * ln(alpha + age_days)
        """)
    sums = (
        weighted_histories.select("*", inline(grid))
        .withColumn("gone", _churn_log_odds())
        .groupBy("index")
        .agg(F.sum(col("weight") * term))
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _alive_probability() -> Column:
    return 1 / (1 + exp(_churn_log_odds()))


def _churn_log_odds() -> Column:
    """Return the log odds that a customer churned after their last purchase."""
    return expr("""
        CASE WHEN repeat_days = 0 THEN double('-Infinity')
        ELSE ln(a / (b + (repeat_days - 1)))
             + (r + repeat_days) * log1p((age_days - tenure_days) / (alpha + tenure_days)) END
        """)


def _expected_purchases_if_alive(days: int) -> Column:
    """Return the expected number of purchases, given that the customer is still active.

    The number of purchase opportunities is negative binomial, and each becomes a purchase only if
    the customer has not churned after an earlier one. Summing over opportunities is equivalent to
    the published hypergeometric formula, but uses only positive terms and avoids its pole at a = 1.
    """
    shape = col("r") + col("repeat_days")
    rate = col("alpha") + col("age_days")
    posterior_b = col("b") + col("repeat_days")
    mean = shape * days / rate
    dispersion = 1 + days / rate
    max_opportunities = ceil(mean + 8 * sqrt(mean * dispersion) + 12 * dispersion)

    def make_state(
        log_prob: Column, survival: Column, purchases: Column, total: Column
    ) -> Column:
        return struct(
            log_prob.alias("log_chance"),
            survival.alias("stays"),
            purchases.alias("bought"),
            total.alias("total"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (shape + k) / (k + 1) * days / (rate + days)
        log_prob = acc["log_chance"] + log(pmf_ratio)
        purchases = acc["bought"] + acc["stays"]
        survival = acc["stays"] * (posterior_b + k) / (col("a") + posterior_b + k)
        return make_state(
            log_prob, survival, purchases, acc["total"] + exp(log_prob) * purchases
        )

    initial_state = make_state(
        -shape * log1p(days / rate), lit(1.0), lit(0.0), lit(0.0)
    )
    return aggregate(sequence(lit(0), max_opportunities), initial_state, update_state)[
        "total"
    ]
