"""Test helpers for inspecting a job's shuffles."""

from __future__ import annotations

import re
from typing import NamedTuple

import pytest


class Shuffle(NamedTuple):
    columns: set[str]
    keys: set[str]
