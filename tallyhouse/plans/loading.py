"""Incrementally load the feed into the fact table, with one run per month of receipt.

Each run appends the month's records that are not yet in the table, writes its metrics to
``load_log``, and checkpoints a digest of its deliveries. Loads are idempotent: after a failure at
any point, the next run skips the rows already written and appends the rest. The feed may contain
the full delivery history or only the latest deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleaning import FillValues, clean_sales
from tallyhouse.operators.feed import deliveries_by, received_from
from tallyhouse.plans.fill_values import StoredFillValues
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import scratch_scope

FACT_TABLE = "sales_facts"
LOG_TABLE = "load_log"

# Delivery counts per source file and record, partitioned by month of receipt.
_RECEIPTS_TABLE = "load_receipts"

# Fact table partitions are named after their run month. The history partition sorts first.
_HISTORY_PARTITION = "0000-00"


def update_fact_table(raw: DataFrame, feed: DataFrame, store: TableStore) -> list[str]:
    """Initialize the fact table from ``raw`` if it does not exist, then run `load_feed`."""
    with scratch_scope(store.spark):
        fill_values = StoredFillValues(raw, store, FACT_TABLE)
        if not store.exists(FACT_TABLE):
            init_fact_table(clean_sales(raw, fill_values), store)
        return load_feed(feed, fill_values, store)


def init_fact_table(sales: DataFrame, store: TableStore) -> None:
    """Write the cleaned history as the first partition of the fact table."""
    null_feed_columns = {
        "record_id": lit(None).cast("long"),
        "received_at": lit(None).cast("timestamp_ntz"),
    }
    store.write_part(
        FACT_TABLE, _HISTORY_PARTITION, sales.withColumns(null_feed_columns)
    )


def load_feed(feed: DataFrame, fill_values: FillValues, store: TableStore) -> list[str]:
    """Load and return, in order, the months whose deliveries changed since their checkpoint."""
    checkpoints = store.marks(LOG_TABLE)
    pending = sorted(deliveries_by(feed, "month").items() - checkpoints.items())
    for month, digest in pending:
        load_month(feed, month, fill_values, store)
        store.set_marks(LOG_TABLE, {month: digest})
    return [month for month, _ in pending]


def load_month(
    feed: DataFrame, month: str, fill_values: FillValues, store: TableStore
) -> None:
    """Append the records received in ``month``, including late arrivals, and log the run."""
    delivered = feed.filter(received_from(month, months=1))
    # Duplicates share a receipt timestamp, so deduplicating within this month is sufficient.
    new_records = delivered.distinct().join(
        _read_facts(store, month, month), "record_id", "left_anti"
    )
    store.append(FACT_TABLE, clean_sales(new_records, fill_values), label=month)
    store.write_part(_RECEIPTS_TABLE, month, _collect_receipts(delivered, month, store))
    store.write_part(
        LOG_TABLE,
        month,
        _build_log_entry(store.read(_RECEIPTS_TABLE, [month]), month, store),
    )


def load_log(store: TableStore) -> DataFrame:
    """Return the load log, with one row per completed run."""
    if store.exists(LOG_TABLE):
        return store.read(LOG_TABLE)
    empty_receipts = store.spark.createDataFrame([], "record_id long, copies long")
    return _build_log_entry(empty_receipts, _HISTORY_PARTITION, store).limit(0)


def _read_facts(store: TableStore, start_month: str, end_month: str) -> DataFrame:
    """Read the rows appended by the runs from ``start_month`` to ``end_month``, inclusive."""
    partitions = [
        partition
        for partition in store.parts(FACT_TABLE)
        if start_month <= partition[: len(_HISTORY_PARTITION)] <= end_month
    ]
    return store.read(FACT_TABLE, partitions)


def _collect_receipts(delivered: DataFrame, month: str, store: TableStore) -> DataFrame:
    """Return the month's delivery counts to date, without double-counting reprocessed files."""
    key_cols = ["file", "record_id"]
    with_source_file = delivered.withColumn("file", input_file_name())
    receipts = with_source_file.groupBy(*key_cols).agg(count("*").alias("copies"))
    if store.exists(_RECEIPTS_TABLE):
        receipts = receipts.union(store.read(_RECEIPTS_TABLE, [month]))
    return receipts.groupBy(*key_cols).agg(F.max("copies").alias("copies"))


def _build_log_entry(receipts: DataFrame, month: str, store: TableStore) -> DataFrame:
    """Compute a run's metrics from the stored tables, so that a rerun gives the same values."""
    loaded = _read_facts(store, month, month).select("year_month", "revenue")
    # No columns are read from earlier partitions; their row counts come from the Parquet footers.
    cumulative_count = _read_facts(store, _HISTORY_PARTITION, month).groupBy().count()
    return (
        receipts.unionByName(loaded, allowMissingColumns=True)
        .unionByName(cumulative_count, allowMissingColumns=True)
        .agg(
            lit(month).alias("run_month"),
            F.sum("copies").alias("delivered_rows"),
            count_distinct("record_id").alias("new_records"),
            count("year_month").alias("loaded_rows"),
            count_if(col("year_month") < month).alias("late_rows"),
            money_sum("revenue").alias("loaded_revenue"),
            F.max("count").alias("table_rows"),
        )
    )
