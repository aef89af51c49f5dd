"""Incremental reads of the input files that a job has not processed yet."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize

_FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


@contextlib.contextmanager
def new_deliveries(
    store: TableStore, job_name: str, data_dir: str, name: str, anew: bool = False
) -> Iterator[DataFrame]:
    """Yield the rows of new or modified input files, and mark the files as processed on success.

    Processed files are tracked in the manifest table ``<job_name>_files``. If the ``with`` block
    fails, the next run gets the same files again. Processed files may be archived at any time and
    are not read again unless ``anew`` is set, which resets the manifest.
    """
    spark = store.spark
    manifest_table = f"{job_name}_files"
    schema = read_input(spark, data_dir, name).schema
    files_df = (
        spark.read.format("binaryFile")
        .load(input_path(data_dir, name))
        .select(*_FILE_METADATA_COLUMNS)
    )
    if anew:
        store.write(manifest_table, files_df.limit(0))
    elif store.exists(manifest_table):
        files_df = files_df.join(
            store.read(manifest_table), _FILE_METADATA_COLUMNS, "left_anti"
        )
    files_df = materialize(files_df)
    # Collecting the paths is safe: Spark already keeps a table's file listing on the driver.
    paths = [row.path for row in files_df.select("path").collect()]
    yield spark.read.schema(schema).parquet(*paths)
    if paths:
        store.append(manifest_table, files_df)
