"""Data quality gates that publish valid input and quarantine the rest for review."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, count

from tallyhouse.functions.money import money_sum
from tallyhouse.operators import audits
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schema import SALES, require_schema
from tallyhouse.session import bounded_tasks, run_together
from tallyhouse.sources import csv_lines
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize


def apply_monthly_quality_gate(
    raw: DataFrame, store: TableStore, max_error_pct: float = audits.MAX_ERROR_PCT
) -> DataFrame:
    """Route each month of raw sales to ``sales_staged`` or ``sales_quarantine``.

    Rows are written unchanged. Returns the error counts and pass/fail result for each month.
    """
    with bounded_tasks(require_schema(raw, SALES)):
        monthly_quality = materialize(audits.check_monthly_quality(raw, max_error_pct))
        passed_months = Lookup(
            monthly_quality.filter("passed").select("year_month"), ["year_month"]
        )
        raw_with_month = raw.withColumn("year_month", audits.raw_month())

        def write_split(table_name: str, join_type: str) -> None:
            store.write(
                table_name,
                passed_months.attach(raw_with_month, join_type).select(*raw.columns),
            )

        splits = {"sales_staged": "left_semi", "sales_quarantine": "left_anti"}
        run_together(
            store.spark,
            [functools.partial(write_split, *split) for split in splits.items()],
        )
    return monthly_quality


def apply_csv_quality_gate(
    lines: DataFrame, store: TableStore, max_error_pct: float = audits.MAX_ERROR_PCT
) -> DataFrame:
    """Clean the valid lines of all passing files as one batch and publish to ``branch_sales``.

    A file fails if its header is incomplete or over ``max_error_pct`` percent of its lines are
    rejected. Failed files are written in full to ``csv_held_back`` and excluded from both the
    output and the fill values. All rejected lines go to ``csv_quarantine``. Returns one row per
    file.
    """
    parsed = materialize(csv_lines.parse_lines(lines))
    file_quality = materialize(_validate_files(lines, parsed, max_error_pct))
    passed_files = Lookup(
        file_quality.filter("passed").select("file_name"), ["file_name"]
    )
    valid_rows = passed_files.attach(csv_lines.get_accepted_rows(parsed), "left_semi")
    cleaned, *_ = run_together(
        store.spark,
        [
            lambda: clean_sales(valid_rows),
            lambda: store.write("csv_quarantine", csv_lines.rejected_lines(parsed)),
            lambda: store.write(
                "csv_held_back", passed_files.attach(lines, "left_anti")
            ),
        ],
    )
    store.write("branch_sales", cleaned)

    published_totals = (
        store.read("branch_sales")
        .groupBy("file_name")
        .agg(
            count("*").alias("published_rows"),
            money_sum("revenue").alias("published_revenue"),
        )
    )
    return file_quality.join(published_totals, "file_name", "left").fillna(0)


def _validate_files(
    lines: DataFrame, parsed: DataFrame, max_error_pct: float
) -> DataFrame:
    is_header_complete = (array_min("places") > 0).alias("complete")
    headers = csv_lines.get_file_layouts(lines).select("file_name", is_header_complete)
    line_counts = parsed.groupBy("file_name").agg(
        count("*").alias("data_lines"), count("reason").alias("rejected_lines")
    )
    is_within_threshold = audits.within_error_threshold(
        ["rejected_lines"], "data_lines", max_error_pct
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(line_counts, "file_name", "left")
        .join(headers, "file_name", "left")
        .fillna({"data_lines": 0, "rejected_lines": 0, "complete": False})
        .withColumn("passed", col("complete") & is_within_threshold)
        .drop("complete")
    )
