"""Append-only streams. Each micro-batch overwrites its own table part, so replays are idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, unix_date

from tallyhouse.operators.audits import check_prices
from tallyhouse.operators.cleaning import FillValues
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.feed import clean_records
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schema import PRODUCT_KEY
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import StreamJob, deduplicate_stream

CLEAN_TABLE = "feed_clean"
QUARANTINE_TABLE = "feed_quarantine"
ALERT_TABLE = "price_alerts"


def build_cleaning_job(
    feed_df: DataFrame, fill_values: FillValues, store: TableStore
) -> StreamJob:
    """Build a job that deduplicates and cleans records, quarantining any with no order ID or date.

    The stream is stateless. Duplicates share the same ``received_at``, so each batch is
    deduplicated only against stored records received on the same days.
    """
    fill_values.learn()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (received_days,) = batch_df.agg(collect_set(_received_day())).first()
        invalid_df = batch_df.filter(~all_not_null("order_id", "date"))
        _append_new_records(
            invalid_df, received_days, store, QUARANTINE_TABLE, str(batch_id)
        )
        _append_new_records(
            clean_records(batch_df, fill_values),
            received_days,
            store,
            CLEAN_TABLE,
            str(batch_id),
        )

    return StreamJob(
        CLEAN_TABLE, store, feed_df, "append", write_batch, lambda df: df.distinct()
    )


def price_alerts(
    feed_df: DataFrame, catalog_df: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that appends one alert per record outside its price band or not in the catalog."""
    prices_df = feed_df.select("record_id", "order_id", *PRODUCT_KEY, "unit_price")
    # Filter before deduplicating so that only the few records with an alert are kept in state.
    alerts_df = check_prices(prices_df, Lookup(catalog_df, PRODUCT_KEY)).filter(
        isnotnull("alert")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write_part(ALERT_TABLE, batch_id, batch_df)

    deduplicated_df = deduplicate_stream(alerts_df, ["record_id"])
    return StreamJob(ALERT_TABLE, store, deduplicated_df, "append", write_batch)


def _received_day() -> Column:
    return unix_date(col("received_at").cast("date"))


def _append_new_records(
    df: DataFrame,
    received_days: list[int],
    store: TableStore,
    table_name: str,
    part_id: str,
) -> None:
    """Write records not stored in another part. The table's ``marks`` track each part's days."""
    overlapping_parts = [
        other_id
        for other_id, days in store.marks(table_name).items()
        if other_id != part_id and set(days) & set(received_days)
    ]
    if overlapping_parts:
        existing_df = store.read(table_name, overlapping_parts).filter(
            _received_day().isin(received_days)
        )
        df = df.join(existing_df, "record_id", "left_anti")
    store.write_part(table_name, part_id, df, marks={part_id: received_days})
