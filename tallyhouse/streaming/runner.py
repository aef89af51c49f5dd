"""Shared streaming utilities: the feed source, deduplication and the job runner.

Each record must be counted exactly once, however late it arrives, so there is no watermark and
state is never evicted. State is kept in RocksDB, on executor disks rather than on the heap, and is
checkpointed in the table store. A micro-batch only accesses the state for its own keys.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.schema import SALES_FEED
from tallyhouse.session import is_local, lent_settings, many_files
from tallyhouse.sources.store import TableStore
from tallyhouse.workspace import materialize, scratch_scope

DEFAULT_FILES_PER_BATCH = 1000

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the sink that writes its micro-batches to the store.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. Every
    ``write_batch`` is idempotent, so no record is lost or duplicated.
    ``prepare`` runs before the write and applies batch-only operations, such as ranking.
    ``on_start`` runs each time the job is started, whether or not a batch follows.
    """

    name: str
    store: TableStore
    stream: DataFrame
    output_mode: str
    write_batch: Callable[[DataFrame, int], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    on_start: Callable[[], None] = lambda: None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise
        it stops after processing the currently available input.
        """
        self.on_start()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.store.path(self.name)}.checkpoint")
            .trigger(**trigger)
        )
        with _default_state_store_config(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input. Write empty tables if no input has ever arrived."""
        with many_files(self.stream.sparkSession):
            self.start().awaitTermination()
        if not self.store.exists(self.name):
            self._process(self.store.spark.createDataFrame([], self.stream.schema), 0)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch in the store's session: evaluating it twice would update the state
        # twice, and the streaming session has adaptive query execution disabled.
        with scratch_scope(self.store.spark):
            self.write_batch(
                materialize(self.prepare(batch_df), reader=self.store.spark), batch_id
            )


def _default_state_store_config(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Temporarily apply defaults for unset configs. A streaming query copies them at startup."""
    config = dict(_STATE_STORE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return lent_settings(spark, config)


def file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Read the sales feed as a stream from a Parquet directory or a single file."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = file_reader(spark, files_per_batch).schema(SALES_FEED)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key over the lifetime of the stream.

    Streaming ``dropDuplicates`` shuffles all rows for a key to a single task. Rows are therefore
    deduplicated map-side first, so that a hot key cannot stall the whole micro-batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
