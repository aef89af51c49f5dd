"""Incrementally update the stored summaries without a full refresh.

Distinct counts are not additive, so the store keeps a narrow ledger of all sales. A merge first
appends unseen records to the ledger as a new partition. The customer table then applies the
partitions it has not merged yet, and the month table recomputes the affected months. Merges are
therefore idempotent: batches can be replayed, applied in any order, or retried after a failure.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    least,
    left,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators import summaries
from tallyhouse.operators.cleaning import FillValues, priced_sales
from tallyhouse.operators.feed import deliveries_by, received_from
from tallyhouse.operators.lookup import Lookup
from tallyhouse.plans.fill_values import StoredFillValues
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize_with_metrics, scratch_scope

LEDGER_TABLE = "sales_ledger"
_LEDGER_COLUMNS = (
    "record_id",
    "order_id",
    "date",
    "customer_id",
    "revenue",
    "year_month",
)
_HISTORY_PARTITION = "history"

# Limits for the order ID filter: the approximate number of ranges and the ID prefix length.
_MAX_ID_RANGES = 32
_MAX_PREFIX_LENGTH = 24

# Aggregates stored per customer. All of them can be updated incrementally.
_CUSTOMER_MEASURES = (
    "total_revenue",
    "revenue_rows",
    "order_count",
    "first_day",
    "last_day",
)


def read_current_customers(store: TableStore) -> DataFrame:
    """Read the lifetime value table, with each customer's ``merge_status`` since initialization."""
    return _get_customer_table(store).read().drop("revenue_rows")


def read_current_months(store: TableStore) -> DataFrame:
    """Read the monthly summary, with initial revenue (``revenue_before``) and ``merge_status``."""
    return _get_month_table(store).read()


def update_customer_table(
    raw: DataFrame, feed: DataFrame, store: TableStore
) -> list[str]:
    """Initialize the customer table from ``raw`` if needed, then merge each changed quarter.

    Returns the merged quarters, each identified by its first month.
    """
    with scratch_scope(store.spark):
        fill_values = _ensure_ledger(raw, store)
        table = _get_customer_table(store)
        if not table.exists():
            init_customer_table(store)
        pending_quarters = _find_unmerged_quarters(feed, table)
        for quarter, digest in pending_quarters.items():
            merge_customers(
                priced_sales(feed.filter(received_from(quarter, 3)), fill_values), store
            )
            store.set_marks(table.name, {quarter: digest})
    return list(pending_quarters)


def update_month_table(raw: DataFrame, feed: DataFrame, store: TableStore) -> list[str]:
    """Update the month table like `update_customer_table`, but merge all quarters in one batch."""
    with scratch_scope(store.spark):
        fill_values = _ensure_ledger(raw, store)
        table = _get_month_table(store)
        if not table.exists():
            init_month_table(store)
        pending_quarters = _find_unmerged_quarters(feed, table)
        if pending_quarters:
            merge_months(
                priced_sales(
                    feed.filter(received_from(min(pending_quarters))), fill_values
                ),
                store,
            )
            store.set_marks(table.name, pending_quarters)
    return list(pending_quarters)


def init_ledger(sales: DataFrame, store: TableStore) -> None:
    """Write the cleaned history as the first partition of the ledger."""
    history = sales.withColumn("record_id", lit(None).cast("long")).select(
        *_LEDGER_COLUMNS
    )
    store.write_part(LEDGER_TABLE, _HISTORY_PARTITION, history, ["year_month"])


def init_customer_table(store: TableStore) -> None:
    """Write lifetime values from the ledger's history, marking every customer ``unchanged``."""
    history = store.read(LEDGER_TABLE, [_HISTORY_PARTITION])
    totals = summaries.summarize(history, ["customer_id"], _CUSTOMER_MEASURES)
    _get_customer_table(store).upsert(_build_customer_rows(totals, lit("unchanged")))


def init_month_table(store: TableStore) -> None:
    """Write the monthly summary from the ledger's history, marking every month ``unchanged``."""
    months = summaries.monthly_revenue(store.read(LEDGER_TABLE, [_HISTORY_PARTITION]))
    initial_rows = months.select(
        "year_month",
        col("total_revenue").alias("revenue_before"),
        *months.columns[1:],
        lit("unchanged").alias("merge_status"),
    )
    _get_month_table(store).upsert(initial_rows)


def merge_customers(records: DataFrame, store: TableStore) -> None:
    """Merge cleaned feed records into the customer table.

    Deltas are added to the stored aggregates. The upsert atomically checkpoints the ledger
    partitions they came from, so no partition is applied twice.
    """
    _append_to_ledger(records, store)
    table = _get_customer_table(store)
    existing = table.read()
    all_partitions = store.parts(LEDGER_TABLE)
    merged_partitions = store.marks(table.name).get(LEDGER_TABLE, [_HISTORY_PARTITION])
    new_sales = store.read(
        LEDGER_TABLE,
        [
            partition
            for partition in all_partitions
            if partition not in merged_partitions
        ],
    )
    deltas = _compute_customer_deltas(
        new_sales, earlier=store.read(LEDGER_TABLE, merged_partitions)
    )

    def apply_delta(col_name: str) -> Column:
        return (deltas[col_name] + zeroifnull(existing[col_name])).alias(col_name)

    total_cents = to_cents("total_revenue") + zeroifnull(
        to_cents("customer_lifetime_value")
    )
    totals = deltas.join(existing, "customer_id", "left").select(
        "customer_id",
        "merge_status",
        from_cents(total_cents).alias("total_revenue"),
        apply_delta("revenue_rows"),
        apply_delta("order_count"),
        least("first_day", to_date("first_purchase")).alias("first_day"),
        greatest("last_day", to_date("last_purchase")).alias("last_day"),
    )
    table.upsert(
        _build_customer_rows(totals, _merge_status()),
        marks={LEDGER_TABLE: all_partitions},
    )


def merge_months(records: DataFrame, store: TableStore) -> None:
    """Merge cleaned feed records into the month table, keyed by the month of sale.

    The month after a restated month is also upserted, since its month-over-month growth changes.
    """
    is_affected = col("year_month").isin(_append_to_ledger(records, store))
    table = _get_month_table(store)
    existing = table.read()
    recomputed = (
        summaries.monthly_revenue(store.read(LEDGER_TABLE).filter(is_affected))
        .join(
            existing.select("year_month", "revenue_before", "merge_status"),
            "year_month",
            "left",
        )
        .withColumn("merge_status", _merge_status())
    )
    months = (
        existing.filter(~is_affected)
        .unionByName(recomputed)
        .withColumnRenamed("mom_growth_pct", "stored_growth")
        .transform(summaries.add_growth)
    )
    growth_changed = ~col("mom_growth_pct").eqNullSafe(col("stored_growth"))
    table.upsert(months.filter(is_affected | growth_changed).select(*existing.columns))


def _get_customer_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "clv_current", "customer_id")


def _get_month_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "monthly_revenue_current", "year_month")


def _ensure_ledger(raw: DataFrame, store: TableStore) -> FillValues:
    """Initialize the ledger if it does not exist, and return the history's fill values."""
    fill_values = StoredFillValues(raw, store, LEDGER_TABLE)
    if not store.exists(LEDGER_TABLE):
        init_ledger(priced_sales(raw, fill_values), store)
    return fill_values


def _find_unmerged_quarters(feed: DataFrame, table: KeyedTable) -> dict[str, str]:
    """Return the digest of each quarter whose deliveries have changed since the last merge."""
    checkpoints = table.store.marks(table.name)
    digests = deliveries_by(feed, "quarter")
    return {
        quarter: digest
        for quarter, digest in digests.items()
        if checkpoints.get(quarter) != digest
    }


def _append_to_ledger(records: DataFrame, store: TableStore) -> list[str]:
    """Append unseen records to the ledger. Return the months of all input records, new or not."""
    batch, metrics = materialize_with_metrics(
        records.select(*_LEDGER_COLUMNS).distinct(), months=collect_set("year_month")
    )
    months = list(metrics["months"])
    existing = store.read(
        LEDGER_TABLE, set(store.parts(LEDGER_TABLE)) - {_HISTORY_PARTITION}
    )
    new_records = batch.join(
        existing.filter(col("year_month").isin(months)), "record_id", "left_anti"
    )
    store.append(LEDGER_TABLE, new_records, ["year_month"])
    return months


def _compute_customer_deltas(new_sales: DataFrame, earlier: DataFrame) -> DataFrame:
    """Aggregate ``new_sales`` per customer. The order count excludes orders seen in ``earlier``."""
    join_keys = ["customer_id", "order_id"]
    batch_orders = Lookup(new_sales.select(*join_keys).distinct(), join_keys)
    candidates = earlier.filter(_build_id_range_filter(batch_orders.table))
    existing_by_customer = batch_orders.attach(candidates, "left_semi").groupBy(
        "customer_id"
    )
    return (
        summaries.summarize(new_sales, ["customer_id"], _CUSTOMER_MEASURES)
        .join(
            existing_by_customer.agg(count_distinct("order_id").alias("known")),
            "customer_id",
            "left",
        )
        .withColumn("order_count", col("order_count") - zeroifnull("known"))
    )


def _build_id_range_filter(orders: DataFrame) -> Column:
    """Build a predicate that covers all ``orders``, using one min/max ID range per ID prefix.

    When IDs increase over time, predicate pushdown lets the reader skip most earlier sales. A
    late-arriving line for an old order gets its own range instead of widening the others.
    """
    prefix_lengths = explode(sequence(lit(0), lit(_MAX_PREFIX_LENGTH))).alias("length")
    ids_by_length = orders.select("order_id", prefix_lengths).groupBy("length")
    prefix_counts = ids_by_length.agg(
        approx_count_distinct(left("order_id", "length")).alias("prefixes")
    )
    (prefix_length,) = (
        prefix_counts.filter(col("prefixes") <= _MAX_ID_RANGES)
        .agg(F.max("length"))
        .first()
    )
    prefix = left("order_id", lit(prefix_length or 0))
    id_ranges = (
        orders.groupBy(prefix).agg(F.min("order_id"), F.max("order_id")).collect()
    )
    conditions = (
        col("order_id").between(min_id, max_id) for _, min_id, max_id in id_ranges
    )
    return functools.reduce(operator.or_, conditions, lit(False))


def _build_customer_rows(totals: DataFrame, status: Column) -> DataFrame:
    """Build table rows: lifetime value columns, the average's denominator, and merge status."""
    with_average = totals.withColumn(
        "avg_order_value", try_divide("total_revenue", "revenue_rows")
    )
    return summaries.select_lifetime_value_columns(
        with_average, "revenue_rows", status.alias("merge_status")
    )


def _merge_status() -> Column:
    """Derive an affected row's status, relative to the initial table, from its stored status."""
    in_initial_table = col("merge_status").isin("unchanged", "updated")
    return when(in_initial_table, "updated").otherwise("inserted")
