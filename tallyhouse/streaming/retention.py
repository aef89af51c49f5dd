"""Streaming cohort retention, allowing for late sales that change a customer's cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
)

from tallyhouse.operators.cleaning import clean_sales_without_imputation
from tallyhouse.operators.cohorts import add_retention
from tallyhouse.operators.lifecycle import filter_customer_sales
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import StreamJob, deduplicate_stream

RETENTION_TABLE = "live_retention"
_RETENTION_KEYS = ("cohort_month", "activity_month")


def cohort_retention(feed: DataFrame, store: TableStore) -> StreamJob:
    """Maintain the active customer count and retention rate per cohort and activity month.

    The streaming state holds each customer's active months. For each customer in a micro-batch, the
    stream emits all active months and the newly seen ones. The writer retracts the customer's old
    contributions and adds the current ones, which also handles a change of cohort. The batch ID is
    committed together with the counts, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.marks(RETENTION_TABLE).get("batch") == batch_id:
            return
        counts = _retention_deltas(batch_df)
        if batch_id:
            counts = counts.union(store.read(RETENTION_TABLE).select(*counts.columns))
        totals = counts.groupBy(*_RETENTION_KEYS).agg(
            F.sum("active_customers").alias("active_customers")
        )
        retention = add_retention(totals.filter(col("active_customers") != 0))
        # Batch 0 does not read the existing table, so it is idempotent without a stored batch ID.
        store.write(RETENTION_TABLE, retention, marks={"batch": batch_id or None})

    activity = filter_customer_sales(clean_sales_without_imputation(feed)).select(
        "customer_id", "year_month"
    )
    all_months = activity.groupBy("customer_id").agg(
        collect_set("year_month").alias("months")
    )
    new_months = deduplicate_stream(activity, activity.columns)
    stream = all_months.unionByName(new_months, allowMissingColumns=True)
    return StreamJob(RETENTION_TABLE, store, stream, "update", write_batch)


def _retention_deltas(batch_df: DataFrame) -> DataFrame:
    customer_months = batch_df.groupBy("customer_id").agg(
        flatten(collect_list("months")).alias("now"),
        collect_list("year_month").alias("new"),
    )
    signed_months = customer_months.selectExpr(
        "stack(2, now, 1L, array_except(now, new), -1L) AS (months, sign)"
    )
    return signed_months.select(array_min("months"), explode("months"), "sign").toDF(
        *_RETENTION_KEYS, "active_customers"
    )
