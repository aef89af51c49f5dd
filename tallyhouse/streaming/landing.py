"""Streaming ingestion of branch CSV files from a landing directory."""

from __future__ import annotations

import logging
import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tallyhouse.filesystem import HadoopPath
from tallyhouse.sources import csv_lines
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import DEFAULT_FILES_PER_BATCH, StreamJob, file_reader

ACCEPTED_TABLE = "landed_sales"
QUARANTINE_TABLE = "landed_quarantine"
HIDDEN_TABLE = "landed_hidden"

# Hidden paths that file writers create for commit markers, checksums and temporary output.
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)(/|$)"
)

# Hidden-file scans list the whole directory, so space them by this multiple of the scan duration.
_SEARCH_PAUSE = 50

log = logging.getLogger(__name__)


def build_csv_ingest_job(
    landing_dir: str, store: TableStore, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> StreamJob:
    """Build a job that ingests each file once, using its own header, and quarantines invalid lines.

    A file must be complete when it appears. Its ``file_name`` is relative to ``landing_dir``.
    Spark ignores files and directories whose names start with ``_`` or ``.``. These are logged and
    listed in `HIDDEN_TABLE`, and are ingested once renamed. The scan for them runs at startup and
    then after batches, throttled to about 2% of the stream's running time.
    """
    text_df = file_reader(store.spark, files_per_batch).text(
        landing_dir, recursiveFileLookup=True
    )
    lines_df = csv_lines.add_file_metadata(text_df, col("_metadata.file_path"))
    file_name, next_scan_time = _relative_path(store.spark, landing_dir), 0.0

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = csv_lines.parse_lines(
            csv_lines.add_line_numbers(batch_df, file_name)
        )
        return parsed_df.withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        store.write_part(
            QUARANTINE_TABLE, batch_id, csv_lines.rejected_lines(parsed_df)
        )
        store.write_part(
            ACCEPTED_TABLE, batch_id, csv_lines.get_accepted_rows(parsed_df)
        )
        if time.monotonic() >= next_scan_time:
            report_hidden_files()

    def report_hidden_files() -> None:
        nonlocal next_scan_time
        start_time = time.monotonic()
        paths = HadoopPath(store.spark, landing_dir).find("{_,.}*")
        next_scan_time = start_time + _SEARCH_PAUSE * (time.monotonic() - start_time)
        hidden_paths = [
            path for path in paths if not _METADATA_PATH_PATTERN.search(path)
        ]
        if hidden_paths:
            log.warning(
                "Not loaded from %s until renamed: %s",
                landing_dir,
                ", ".join(hidden_paths),
            )
        hidden_path_col = explode(lit(hidden_paths).cast("array<string>")).alias(
            "file_name"
        )
        store.write(
            HIDDEN_TABLE, store.spark.range(1, numPartitions=1).select(hidden_path_col)
        )

    return StreamJob(
        ACCEPTED_TABLE,
        store,
        lines_df,
        "append",
        write_batch,
        parse_batch,
        report_hidden_files,
    )


def summarize_landed_files(
    store: TableStore, group_by: Column | str = "file_name"
) -> DataFrame:
    """Return accepted and rejected line counts, order count and date range per ingested file.

    ``group_by`` can be an expression over ``file_name``, for example to group by branch directory.
    """
    rejected_df = store.read(QUARANTINE_TABLE).select("file_name", "reason")
    return (
        store.read(ACCEPTED_TABLE)
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(group_by)
        .agg(
            count_if(isnull("reason")).alias("accepted_lines"),
            count("reason").alias("rejected_lines"),
            count_distinct("order_id").alias("order_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Convert the URI in ``file_name`` to a URL-decoded path relative to ``base_dir``."""
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{{HadoopPath(spark, base_dir).depth()}}}/"
    )
    encoded_path = regexp_replace("file_name", prefix_pattern, "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
