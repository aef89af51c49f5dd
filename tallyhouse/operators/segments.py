"""Customer ranking, scoring and sampling without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
)

from tallyhouse.functions.dates import days_between, to_month_key
from tallyhouse.functions.draws import DEFAULT_SEED, uniform_draw
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.order_statistics import ValueCounts
from tallyhouse.operators.ranking import add_running_totals, get_top_n_per_group
from tallyhouse.operators.summaries import summarize_customers_to_date
from tallyhouse.workspace import materialize

_NUM_SCORE_BINS = 5


def compute_rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase, order count and total revenue."""
    return summarize_customers_to_date(sales, ["order_count", "total_revenue"]).select(
        "customer_id",
        days_between("last_day", "today").alias("recency_days"),
        col("order_count").alias("frequency"),
        col("total_revenue").alias("monetary"),
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value; 5 is best.

    A score is 1 plus the number of full quintiles of customers who rank strictly lower, so equal
    values get equal scores. Only the four quintile cutoffs are needed to compute it.
    """
    customers = compute_rfm_measures(sales)
    score_inputs = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    ranks = {
        f"cut_{k}": f"ceil(total * {k} / {_NUM_SCORE_BINS}) - 1"
        for k in range(1, _NUM_SCORE_BINS)
    }
    cutoffs = ValueCounts.of(unpivoted, ["score"], "merit").values_at_ranks(
        ["score"], ranks
    )
    cutoffs_by_score = dict(cutoffs.select("score", array(*ranks)).collect())

    def compute_score(name: str) -> Column:
        above_cutoff = (
            (score_inputs[name] > cutoff).cast("long")
            for cutoff in cutoffs_by_score.get(name, ())
        )
        return sum(above_cutoff, lit(1).cast("long"))

    scored = customers.withColumns({name: compute_score(name) for name in score_inputs})
    return scored.withColumn(
        "segment", concat(*(col(name).cast("string") for name in score_inputs))
    )


def compute_clv_pareto(customers: DataFrame) -> DataFrame:
    """Rank customers by lifetime value and compute their decile and cumulative share of value."""
    clv_cents = customers.select(
        "customer_id", to_cents("customer_lifetime_value").alias("cents")
    )
    return add_running_totals(
        clv_cents, [desc("cents"), "customer_id"], "cents"
    ).select(
        "customer_id",
        from_cents("cents").alias("customer_lifetime_value"),
        "rank",
        expr("10 * (rank - 1) div row_total + 1").alias("decile"),
        from_cents("running_total").alias("cumulative_value"),
        try_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def sample_cohorts(
    customers: DataFrame, per_cohort: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a stratified sample of the lifetime value table, up to ``per_cohort`` per cohort.

    Sampling is uniform within a cohort. ``weight`` is the number of customers each sampled row
    represents, so weighted sample statistics estimate those of the full population.
    """
    columns = [
        "customer_id",
        "cohort_month",
        "customer_lifetime_value",
        "customer_tenure_days",
    ]
    population = materialize(
        customers.withColumn("cohort_month", to_month_key("first_purchase")).select(
            *columns
        )
    )
    random_order = [uniform_draw(seed, "cohort sample", "customer_id"), "customer_id"]
    sampled = get_top_n_per_group(
        population, per_cohort, random_order, ["cohort_month"]
    )
    weight = greatest(count("*") / per_cohort, lit(1.0)).alias("weight")
    weights = population.groupBy("cohort_month").agg(weight)
    return sampled.join(weights, "cohort_month").select(*columns, "weight")
