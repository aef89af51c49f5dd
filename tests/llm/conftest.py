"""Fixtures for the training-data tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(medium_data):
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
