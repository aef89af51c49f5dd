"""Fault injection for simulating a job crash at a specific point."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Iterator
from unittest import mock

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextlib.contextmanager
def stop_at(target: type, method_name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to fail after ``after_calls`` calls and assert that the block raises that error."""
    original = getattr(target, method_name)
    call_counter = itertools.count()

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with mock.patch.object(target, method_name, inject_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
