"""Scratch space for intermediate tables.

Results reused by several steps are written as Parquet under the shared directory set by
``spark.checkpoint.dir``. Unlike cached blocks, these files survive executor loss and give readers
column pruning and accurate size statistics. Each application creates its own subdirectory, which
is deleted when the application exits.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.filesystem import TemporaryFolder
from tallyhouse.session import is_local

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    with _application_folders_lock:
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        return _application_folders[parent]


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit.

    This stops long-running applications, such as streaming jobs, from filling the shared directory.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(table: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``table`` to the scratch directory and return a DataFrame that reads it back.

    The result is bound to the ``reader`` session, which defaults to the session of ``table``.
    """
    spark = reader or table.sparkSession
    path = new_scratch_path(spark, "table")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(table.observe(observation, *metrics)), observation.get
