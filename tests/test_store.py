"""Tests for the table store, scratch directory and input tables."""

from __future__ import annotations
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse import workspace

PAIRS_SCHEMA = "key string, n long"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
