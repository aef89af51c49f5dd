"""Apply order corrections to the stored customer and monthly summaries.

Only the customers and months affected by a corrected order, before or after the change, are
recomputed. Their keys are persisted before the history is updated, so the next run can resume an
interrupted one. The initial summaries are kept as a baseline to show the effect of corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.operators import summaries
from tallyhouse.operators.cleaning import clean_sales_without_imputation, priced_sales
from tallyhouse.operators.lookup import Lookup
from tallyhouse.plans import history
from tallyhouse.plans.fill_values import StoredFillValues
from tallyhouse.plans.recounts import Backlog, recounted_customers, recounted_months
from tallyhouse.session import bounded_tasks, run_together
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize, scratch_scope

CUSTOMER_TABLE = "clv_corrected"
MONTH_TABLE = "monthly_revenue_corrected"

# Customer and month keys of the original history rows that corrections have replaced or deleted.
_ORIGINALS_TABLE = "corrected_originals"
_SUMMARY_KEYS = ("customer_id", "year_month")


def correct_summaries(
    raw: DataFrame, corrections: DataFrame, store: TableStore
) -> None:
    """Apply corrections to the history and both summaries, initializing from ``raw`` if needed."""
    with scratch_scope(store.spark), bounded_tasks(raw):
        fill_values = StoredFillValues(raw, store, MONTH_TABLE)
        if not store.exists(MONTH_TABLE):
            history.store_history(raw, store)
            _init_summaries(priced_sales(raw, fill_values), store)

        change = history.plan_change(store, corrections)
        backlog = Backlog(store, MONTH_TABLE)
        original_rows = clean_sales_without_imputation(
            change.before.filter(isnull("correction_id"))
        )
        store.append(_ORIGINALS_TABLE, original_rows.select(*_SUMMARY_KEYS).distinct())
        backlog.add(
            clean_sales_without_imputation(
                change.before.unionByName(change.after)
            ).select(*_SUMMARY_KEYS)
        )
        change.commit()

        sales = priced_sales(history.read_history(store), fill_values)
        affected_customers = backlog.keys("customer_id")
        recomputed = recounted_customers(sales, affected_customers)
        _get_customer_table(store).replace(affected_customers, materialize(recomputed))
        store.write(
            MONTH_TABLE,
            recounted_months(store.read(MONTH_TABLE), sales, backlog.months()),
        )
        backlog.clear()


def correction_report(store: TableStore) -> DataFrame:
    """Return the ``merge_status`` of each customer and month in the initial or current summary."""
    comparisons = [
        _compare_with_initial(
            store, "customer", CUSTOMER_TABLE, "customer_id", "customer_lifetime_value"
        ),
        _compare_with_initial(
            store, "month", MONTH_TABLE, "year_month", "total_revenue"
        ),
    ]
    report = comparisons[0].unionByName(comparisons[1], allowMissingColumns=True)
    return report.select(*report.drop("merge_status").columns, "merge_status")


def _get_customer_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, CUSTOMER_TABLE, "customer_id")


def _init_summaries(sales: DataFrame, store: TableStore) -> None:
    run_together(
        store.spark,
        [
            lambda: store.write(
                f"{CUSTOMER_TABLE}_start", summaries.customer_lifetime_value(sales)
            ),
            lambda: store.write(
                f"{MONTH_TABLE}_start", summaries.monthly_revenue(sales)
            ),
        ],
    )
    _get_customer_table(store).create(store.read(f"{CUSTOMER_TABLE}_start"))
    store.write(MONTH_TABLE, store.read(f"{MONTH_TABLE}_start"))


def _compare_with_initial(
    store: TableStore,
    summary_name: str,
    table_name: str,
    key_col: str,
    revenue_col: str,
) -> DataFrame:
    replacements = clean_sales_without_imputation(
        history.read_history(store).filter(isnotnull("correction_id"))
    )
    corrected_keys = (
        store.read(_ORIGINALS_TABLE)
        .select(key_col)
        .union(replacements.select(key_col))
        .distinct()
    )
    initial = store.read(f"{table_name}_start").select(
        key_col, col(revenue_col).alias("revenue_before")
    )
    current = store.read(table_name).withColumnRenamed(revenue_col, "total_revenue")
    status = (
        when(isnull("revenue_before"), "inserted")
        .when(isnull("total_revenue"), "deleted")
        .when(col("is_corrected"), "updated")
        .otherwise("unchanged")
    )
    return (
        Lookup(corrected_keys.withColumn("is_corrected", lit(True)), [key_col])
        .attach(initial.join(current, key_col, "full"))
        .select(lit(summary_name).alias("summary"), "*", status.alias("merge_status"))
        .withColumnRenamed(key_col, "summary_key")
        .drop("is_corrected")
    )
