"""Queries that run a streaming job over all available feed data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import FillValues
from tallyhouse.sources.inputs import input_path, read_input, read_sales
from tallyhouse.streaming import ingest, retention, totals
from tallyhouse.streaming.runner import StreamJob, read_feed


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, input_path(data_dir, "sales_feed"))


def _read_output_table(job: StreamJob) -> DataFrame:
    job.catch_up()
    return job.store.read(job.name)
