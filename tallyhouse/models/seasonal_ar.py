"""Seasonal autoregression for many monthly series, with partial pooling within groups.

Each series is modeled as its *level* times its group's *pattern* (trend and yearly seasonality),
plus residuals z that follow SARIMA(1,0,0)(1,0,0) with period 12:

    z[t] = ar * z[t-1] + seasonal_ar * (z[t-12] - ar * z[t-13]) + noise

Both coefficients and the residual variance are weighted means of the series-level and group-level
estimates, so the same model handles anything from one month to many years of history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.dates import month_index_to_key, month_key_to_index
from tallyhouse.functions.student_t import t_quantile
from tallyhouse.models.forecasting import DEFAULT_HORIZON, explode_future_months
from tallyhouse.models.seasonal import SEASON_LENGTH
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.trends import fill_gaps
from tallyhouse.workspace import materialize

# Per-month exponential decay factors for the series level and the group pattern.
_LEVEL_DISCOUNT = 0.75
_SEASONAL_DISCOUNT = 0.95

# Prior weight of the group estimate, in equivalent months of a series' own history.
_GROUP_PRIOR_MONTHS = 12

# Prior weight of the global pattern, in equivalent number of series in a group.
_GLOBAL_PRIOR_SERIES = 500

# Prior residual variance, as a fraction of mean squared revenue.
_DEFAULT_SPREAD = 0.5

# Months below this fraction of median total revenue are treated as outages, not seasonality.
_OUTAGE_THRESHOLD = 0.2


def forecast_seasonal_ar(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    group: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    level_pct: int = 95,
) -> DataFrame:
    """Forecast every series, with prediction intervals, for the months after the table's latest.

    ``group`` is the column in ``keys`` used to pool similar series; if omitted, all series are
    pooled together. Months without sales after a series' first month are filled with zero.
    """
    if horizon > SEASON_LENGTH:
        raise ValueError(f"The horizon must be at most {SEASON_LENGTH} months")
    observations = materialize(
        monthly.select(
            *keys,
            xxhash64(group or lit(0)).alias("pool"),
            month_key_to_index("year_month").alias("month"),
            col("total_revenue").alias("revenue"),
        )
    )
    series = materialize(
        _estimate_series_parameters(
            _add_group_pattern(observations, keys, horizon), keys
        )
    )
    fitted = _shrink_estimates(
        series, {"ar": 0, "seasonal_ar": 0, "spread": _DEFAULT_SPREAD}
    )

    ar = col("ar")
    seasonal_ar = col("seasonal_ar")
    step = col("step")

    def get_residual(lag: Column | int) -> Column:
        observation = get("latest_first", lit(lag).cast("int"))
        return zeroifnull(
            observation["revenue"] - col("level") * observation["pattern"]
        )

    pattern = get("pattern_ahead", (step - 1).cast("int"))
    adjusted_residual = get_residual(0) - seasonal_ar * get_residual(SEASON_LENGTH)
    forecast = (
        col("level") * pattern
        + seasonal_ar * get_residual(SEASON_LENGTH - step)
        + ar**step * adjusted_residual
    )
    # Unexplained share of variance plus level estimation error. Variance scales with the pattern.
    variance_factor = (1 - seasonal_ar**2) * (1 - ar ** (2 * step)) + col("level_error")
    variance = (
        col("spread")
        * col("mean_square")
        * variance_factor
        * pattern
        / col("mean_pattern")
    )
    degrees_of_freedom = col("history_months") - 1 + _GROUP_PRIOR_MONTHS
    margin = t_quantile(0.5 + level_pct / 200, degrees_of_freedom) * sqrt(variance)
    return explode_future_months(fitted, horizon).select(
        *keys,
        "step",
        "year_month",
        "history_months",
        "ar",
        "seasonal_ar",
        forecast.alias("forecast_revenue"),
        (forecast - margin).alias(f"lower_{level_pct}"),
        (forecast + margin).alias(f"upper_{level_pct}"),
    )


def _add_group_pattern(df: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Fill gaps in each series through the table's latest month and add its group's ``pattern``."""
    volume = F.sum(F.abs("revenue")).alias("volume")
    # Safe to collect: one row per calendar month.
    monthly_stats = df.groupBy("month").agg(volume, count("*")).collect() or [
        (0, 0.0, 1)
    ]
    months, volumes, series_counts = map(np.array, zip(*monthly_stats))
    first_month = int(months.min())
    last_month = int(months.max())
    totals = np.bincount(months - first_month, volumes)
    smoother = _build_trend_season_matrix(totals, horizon)
    global_prior = totals * _GLOBAL_PRIOR_SERIES / series_counts.max()

    def fit_group(group_table: pa.Table) -> pa.Table:
        blended = global_prior.copy()
        blended[group_table["month"].to_numpy() - first_month] += group_table[
            "volume"
        ].to_numpy()
        pattern = np.maximum(
            smoother @ blended / (blended.mean() or 1), _OUTAGE_THRESHOLD
        )
        return pa.table({"pool": group_table["pool"][:1], "patterns": [pattern]})

    patterns = (
        df.groupBy("pool", "month")
        .agg(volume)
        .groupBy("pool")
        .applyInArrow(fit_group, "pool long, patterns array<double>")
    )
    filled = fill_gaps(
        df.withColumn("last", lit(last_month)), "month", ["revenue"], keys, "last"
    )
    return (
        Lookup(patterns, ["pool"])
        .attach(filled)
        .withColumn(
            "pattern", get("patterns", (col("month") - first_month).cast("int"))
        )
        .withColumn("pattern_ahead", F.slice("patterns", -horizon, horizon))
        .drop("patterns")
    )


def _build_trend_season_matrix(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Build the matrix mapping monthly totals to their weighted least-squares fit and forecast.

    The trend is linear in log time, so it flattens when extrapolated. A small ridge penalty shrinks
    the seasonal effects toward their mean and the trend toward zero when data is sparse.
    """
    time = np.arange(len(totals) + horizon)
    design = np.column_stack(
        [np.log(time + SEASON_LENGTH / 4), np.eye(SEASON_LENGTH)[time % SEASON_LENGTH]]
    )
    is_normal = totals >= _OUTAGE_THRESHOLD * np.median(totals)
    weighted = (
        design[: len(totals)].T
        * is_normal
        * _SEASONAL_DISCOUNT ** time[: len(totals)][::-1]
    )
    penalty = 0.05 * np.eye(SEASON_LENGTH + 1)
    penalty[1:, 1:] -= 0.05 / SEASON_LENGTH
    return design @ np.linalg.solve(
        weighted @ design[: len(totals)] + penalty, weighted
    )


def _estimate_series_parameters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of estimates per series, with sample sizes in ``<name>_months``."""
    series_window = Window.partitionBy(*keys)
    revenue = col("revenue")
    pattern = col("pattern")
    z = col("z")
    ordered_window = series_window.orderBy("month")
    last_year = col("last_year")
    adjusted = col("adjusted")

    def sum_over_series(values: Column) -> Column:
        return F.sum(values).over(series_window)

    # Estimate the lag-1 coefficient from the residuals after removing the seasonal AR term.
    pair_count = count(last_year).over(series_window)
    seasonal_ar = (
        _burg_correlation(z, last_year, sum_over_series)
        * pair_count
        / (pair_count + _GROUP_PRIOR_MONTHS)
    )
    df = (
        df.withColumn(
            "z", revenue - pattern * sum_over_series(revenue) / sum_over_series(pattern)
        )
        .withColumn("last_year", F.lag(z, SEASON_LENGTH).over(ordered_window))
        .withColumn("adjusted", z - zeroifnull(seasonal_ar * last_year))
        .withColumn("previous", F.lag(adjusted).over(ordered_window))
    )

    weight = F.pow(_LEVEL_DISCOUNT, col("last") - col("month"))
    history = collect_list(struct("month", "revenue", "pattern"))
    return df.groupBy(*keys, "pool", "pattern_ahead").agg(
        count("*").alias("history_months"),
        month_index_to_key(F.max("month")).alias("last_month"),
        sort_array(history, asc=False).alias("latest_first"),
        (F.sum(weight * revenue) / F.sum(weight * pattern)).alias("level"),
        (F.sum(weight * weight) / F.sum(weight) ** 2).alias("level_error"),
        avg(revenue * revenue).alias("mean_square"),
        avg(pattern).alias("mean_pattern"),
        try_divide(var_samp(z), avg(revenue * revenue)).alias("spread"),
        count("previous").alias("spread_months"),
        _burg_correlation(adjusted, col("previous"), F.sum).alias("ar"),
        count("previous").alias("ar_months"),
        _burg_correlation(z, last_year, F.sum).alias("seasonal_ar"),
        count(last_year).alias("seasonal_ar_months"),
    )


def _burg_correlation(
    current: Column, lagged: Column, sum_fn: Callable[[Column], Column]
) -> Column:
    """Return Burg's AR coefficient, which is bounded to [-1, 1] unlike a least-squares estimate."""
    return try_divide(
        2 * sum_fn(current * lagged), sum_fn(current * current + lagged * lagged)
    )


def _shrink_estimates(series: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Shrink each named estimate toward its group estimate, itself shrunk toward the prior."""

    def get_total_and_weight(name: str) -> tuple[Column, Column]:
        months = col(f"{name}_months")
        return zeroifnull(name) * months, months

    def shrink(total: Column, months: Column, prior_mean: Column | float) -> Column:
        return (total + _GROUP_PRIOR_MONTHS * prior_mean) / (
            months + _GROUP_PRIOR_MONTHS
        )

    group_estimates = series.groupBy("pool").agg(
        *(
            shrink(*map(F.sum, get_total_and_weight(name)), prior).alias(
                f"group_{name}"
            )
            for name, prior in priors.items()
        )
    )
    estimates = {
        name: shrink(*get_total_and_weight(name), col(f"group_{name}"))
        for name in priors
    }
    return Lookup(group_estimates, ["pool"]).attach(series).withColumns(estimates)
