"""Shared test fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.operators.cleaning import clean_sales
from tests import samples

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})
