"""Deterministic, seeded random sampling.

Each draw is a hash of the seed, a salt and the row's key columns. Unlike ``rand``, the result
is stable across repartitioning and task retries.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def uniform_draw(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1). Draws with different salts are independent."""
    hash_value = xxhash64(lit(f"{seed}:{salt}"), *key_cols)
    return shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def random_int(draw: Column, count: Column | int) -> Column:
    """Map a uniform draw to an integer from 0 to ``count - 1``."""
    return floor(draw * count)


def random_date(draw: Column, start: datetime.date, end: datetime.date) -> Column:
    """Map a uniform draw to a date from ``start`` (inclusive) to ``end`` (exclusive)."""
    if end <= start:
        raise ValueError("The end must lie after the start")
    return date_add(lit(start), random_int(draw, (end - start).days).cast("int"))


def weighted_choice(draw: Column, weights: Mapping[str | int, float]) -> Column:
    """Map a uniform draw to a key of ``weights``, with probability proportional to its weight.

    Uses Walker's alias method, so the cost per row is constant in the number of keys. Returns
    null if ``weights`` is empty.
    """
    if not weights:
        return lit(None).cast("string")
    if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive")
    probs, aliases = _build_alias_table(list(weights.values()))
    position = draw * len(weights)
    slot = position.cast("int")
    is_accepted = position - slot < get(lit(probs), slot)
    return get(
        lit(list(weights)), when(is_accepted, slot).otherwise(get(lit(aliases), slot))
    )


def _build_alias_table(weights: list[float]) -> tuple[list[float], list[int]]:
    """Return the acceptance probability and alias index for each slot of the alias table."""
    mean_weight = sum(weights) / len(weights)
    probs = [weight / mean_weight for weight in weights]
    aliases = list(range(len(weights)))
    underfull = [slot for slot, prob in enumerate(probs) if prob < 1]
    overfull = [slot for slot, prob in enumerate(probs) if prob >= 1]
    while underfull and overfull:
        slot, alias = underfull.pop(), overfull[-1]
        aliases[slot] = alias
        probs[alias] -= 1 - probs[slot]
        if probs[alias] < 1:
            underfull.append(overfull.pop())
    return probs, aliases
