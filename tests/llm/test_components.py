"""Tests for connected components, in memory and on Spark."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.components import local_connected_components
from tests.llm.support import connected_components

EDGES_SCHEMA = "id long, other long"


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    labels = local_connected_components(30, left, right)
    assert dict(enumerate(labels)) == connected_components(range(30), edges)
