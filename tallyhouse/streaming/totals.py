"""Streaming jobs that maintain running totals with exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnull, posexplode, when

from tallyhouse.functions.dates import days_between, parse_date
from tallyhouse.operators.audits import MAX_ERROR_PCT, within_error_threshold
from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.feed import billed_records
from tallyhouse.operators.summaries import (
    MEASURES,
    select_lifetime_value_columns,
    rank_salespeople,
)
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import StreamJob, deduplicate_stream

MONTHLY_TABLE = "live_monthly_revenue"
CUSTOMER_TABLE = "live_customer_value"
LEADERBOARD_TABLE = "live_leaderboard"
QUALITY_TABLE = "feed_quality"

_ORDER_DISTINCT_COUNTS = {"order_count": "order_id"}
_ORDER_AND_CUSTOMER_DISTINCT_COUNTS = _ORDER_DISTINCT_COUNTS | {
    "unique_customers": "customer_id"
}


def aggregate_totals(
    feed: DataFrame, key: str, distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Aggregate record count, revenue, date range and the given distinct counts per ``key``.

    Streaming aggregations do not support exact distinct counts. Instead, each record is exploded
    into one row for its record ID, which carries the revenue and date, and one row for each ID to
    count. These rows are deduplicated per key and then aggregated with plain counts and sums.
    """
    count_columns = {"record_count": "record_id", **distinct_counts}
    ids = array(*(col(column).cast("string") for column in count_columns.values()))
    is_record = col("kind") == 0
    exploded = (
        billed_records(feed)
        .select(key, "revenue", "date", posexplode(ids).alias("kind", "id"))
        .filter(all_not_null(key, "id"))
        .withColumns({name: when(is_record, col(name)) for name in ("revenue", "date")})
    )
    measures = ("total_revenue", "avg_order_value", "first_day", "last_day")
    return (
        deduplicate_stream(exploded, [key, "kind", "id"])
        .groupBy(key)
        .agg(
            *(MEASURES[name]().alias(name) for name in measures),
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(count_columns)
            ),
        )
    )


def monthly_revenue(feed: DataFrame, store: TableStore) -> StreamJob:
    """Maintain revenue and record, order and customer counts by sale month, including late data."""
    monthly_totals = aggregate_totals(
        feed, "year_month", _ORDER_AND_CUSTOMER_DISTINCT_COUNTS
    ).select(
        "year_month",
        "record_count",
        "total_revenue",
        *_ORDER_AND_CUSTOMER_DISTINCT_COUNTS,
    )
    return _create_overwrite_job(MONTHLY_TABLE, store, monthly_totals)


def leaderboard(feed: DataFrame, store: TableStore) -> StreamJob:
    """Maintain totals per salesperson, re-ranked after every micro-batch."""
    totals = aggregate_totals(
        feed, "salesperson", _ORDER_AND_CUSTOMER_DISTINCT_COUNTS
    ).select("salesperson", "total_revenue", *_ORDER_AND_CUSTOMER_DISTINCT_COUNTS)
    return replace(
        _create_overwrite_job(LEADERBOARD_TABLE, store, totals),
        prepare=rank_salespeople,
    )


def customer_value(feed: DataFrame, store: TableStore) -> StreamJob:
    """Maintain customer lifetime value. Each micro-batch upserts only the changed customers."""
    table = KeyedTable(store, CUSTOMER_TABLE, "customer_id")
    customers = select_lifetime_value_columns(
        aggregate_totals(feed, "customer_id", _ORDER_DISTINCT_COUNTS)
    )
    return StreamJob(
        table.name,
        store,
        customers,
        "update",
        lambda batch_df, _: table.upsert(batch_df),
    )


def quality_monitor(
    feed: DataFrame, store: TableStore, max_error_pct: float = MAX_ERROR_PCT
) -> StreamJob:
    """Track redeliveries, missing values and delays per received date, with an alert flag.

    ``delivered_rows`` includes duplicate deliveries; all other metrics count each record once.
    """
    received_date = col("received_at").cast("date")
    checks = nan_to_null(feed).select(
        "record_id",
        received_date.alias("received_date"),
        (~all_not_null("order_id", "date")).alias("lacks_key"),
        isnull("unit_price").alias("lacks_price"),
        days_between(parse_date("date"), received_date).alias("delay"),
    )
    deliveries = checks.select("received_date")
    daily_metrics = (
        deduplicate_stream(checks, ["record_id"])
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(
            count_if(isnull("record_id")).alias("delivered_rows"),
            count("record_id").alias("record_count"),
            count_if("lacks_key").alias("missing_keys"),
            count_if("lacks_price").alias("missing_prices"),
            count_if(col("delay") > 0).alias("late_records"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    is_healthy = within_error_threshold(
        ["missing_keys", "missing_prices"], "record_count", max_error_pct
    )
    return _create_overwrite_job(
        QUALITY_TABLE, store, daily_metrics.withColumn("alert", ~is_healthy)
    )


def _create_overwrite_job(name: str, store: TableStore, totals: DataFrame) -> StreamJob:
    """Create a complete-mode job for a table small enough to overwrite on every micro-batch."""
    return StreamJob(
        name, store, totals, "complete", lambda batch_df, _: store.write(name, batch_df)
    )
