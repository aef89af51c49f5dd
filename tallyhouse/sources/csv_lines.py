"""Parse branch CSV exports as numbered text lines, accepting or rejecting each line.

Each file has its own header, while Spark's CSV reader applies one column order to all files.
Headers are joined to the lines instead, so a file does not have to be processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schema import SALES_COLUMNS
from tallyhouse.sources.csv_fields import convert_fields, header_layouts, split_fields
from tallyhouse.workspace import materialize


def add_file_metadata(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Add the file name and split offset to batch or streaming text, for `add_line_numbers`."""
    return text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(
    df: DataFrame, file_name_expr: ColumnOrName = "file_name"
) -> DataFrame:
    """Add each line's ``line_no`` within its file, even if the file is read in multiple splits.

    Row IDs follow line order within a split, and the line counts of earlier splits give its offset.
    ``file_name_expr`` sets the output file name. It can be an expression over ``file_name`` and is
    evaluated once per split.
    """
    split_keys = ["file_name", "split_start"]
    # Materialize the row IDs, since a second read might split the files differently.
    lines_df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*split_keys, (cumulative_lines - col("last_id")).alias("offset"))
        .withColumn("new_name", as_column(file_name_expr))
    )
    line_no = (col("row_id") + col("offset")).alias("line_no")
    file_name = col("new_name").alias("file_name")
    return (
        Lookup(offsets_df, split_keys)
        .attach(lines_df)
        .select(file_name, line_no, "line_text")
    )


def get_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the `header_layouts` for all files that have a first line."""
    return header_layouts(
        lines_df.filter("line_no = 1").withColumnRenamed("line_text", "header")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns, with a rejection ``reason`` if invalid."""
    data_df = lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
    # Rebalance the headers: they are spread across all tasks, which would each write a tiny file.
    with_layout_df = Lookup(
        get_file_layouts(lines_df).hint("rebalance"), ["file_name"]
    ).attach(data_df)
    return convert_fields(
        with_layout_df.withColumn("fields", split_fields("line_text"))
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as uncleaned sales rows, with ``file_name`` as the first column."""
    return parsed_df.filter(isnull("reason")).select("file_name", *SALES_COLUMNS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, line number, rejection reason and raw text."""
    return parsed_df.filter(isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line_text"
    )
