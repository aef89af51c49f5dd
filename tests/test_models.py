"""Tests for fitted models using brute-force references, simulated data and holdout accuracy."""

from __future__ import annotations

import collections
import datetime
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from tallyhouse.models.newton import maximize
from tallyhouse.operators.affinity import compute_product_affinity
from tallyhouse.operators.cleaning import clean_sales_without_imputation

RFM_SCHEMA = "customer_id string, recency_days long, frequency long, monetary double"
HISTORIES_SCHEMA = "repeat_days long, tenure_days long, age_days long"


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


QUARTER_END_DAYS = ("03-31", "06-30", "09-30", "12-31")
QUARTER_ENDS = [
    f"{year}-{day}" for year in (2023, 2024, 2025) for day in QUARTER_END_DAYS
][1:]


def test_newton_converges_on_rosenbrock_function():
    def negative_rosenbrock(points):
        x, y = points.T
        return -((1 - x) ** 2) - 10 * (y - x**2) ** 2

    assert maximize(negative_rosenbrock, np.array([-1.5, 2.0])) == pytest.approx(
        [1, 1], abs=0.01
    )


def reference_log_likelihood(parameters, x, t_x, age):
    r, alpha, a, b = parameters

    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    common_term = (
        math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
    )
    active_term = log_beta(a, b + x) - (r + x) * math.log(alpha + age)
    churned_term = (
        log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + t_x) if x else -math.inf
    )
    return common_term + np.logaddexp(active_term, churned_term)
