"""Quantiles of Student's t distribution, for prediction intervals on short time series."""

from __future__ import annotations

import functools
import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, when

# Above this many degrees of freedom, `_large_sample_quantile` is accurate to ten digits.
_TABLE_SIZE = 120


def t_quantile(probability: float, dof: Column) -> Column:
    """Return the ``probability`` quantile for ``dof`` degrees of freedom, or null if dof < 1."""
    if not 0.5 < probability < 1:
        raise ValueError("The probability must lie between 0.5 and 1")
    lookup_table = expr(
        f"array({', '.join(f'{value!r}D' for value in _table(probability))})"
    )
    return when(dof > _TABLE_SIZE, _large_sample_quantile(probability, dof)).otherwise(
        get(lookup_table, (dof - 1).cast("int"))
    )


@functools.cache
def _table(probability: float) -> tuple[float, ...]:
    return tuple(_exact_quantile(probability, dof) for dof in range(1, _TABLE_SIZE + 1))


def _exact_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by solving for the angle atan(t / sqrt(dof)).

    The angle's density is a power of the cosine. Its integral is concave, so Newton's method
    converges monotonically from zero.
    """
    power = dof - 1
    target = (2 * probability - 1) * _cosine_power_integral(power, math.pi / 2)
    angle, step = 0.0, 1.0
    while step > 1e-14:
        step = (target - _cosine_power_integral(power, angle)) / math.cos(
            angle
        ) ** power
        angle += step
    return math.sqrt(dof) * math.tan(angle)


def _cosine_power_integral(power: int, angle: float) -> float:
    """Integrate cos(x) ** power from 0 to ``angle`` using the reduction formula."""
    sine, cosine = math.sin(angle), math.cos(angle)
    integral = sine if power % 2 else angle
    for exponent in range(2 + power % 2, power + 1, 2):
        integral = (
            sine * cosine ** (exponent - 1) + (exponent - 1) * integral
        ) / exponent
    return integral


def _large_sample_quantile(probability: float, dof: Column) -> Column:
    """Approximate by expanding around the normal quantile (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return sum(term / F.pow(dof, order) for order, term in enumerate(terms))
