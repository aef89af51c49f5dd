"""Linear trend and exponential smoothing forecasts for multiple monthly revenue series.

The input has the series ``keys``, ``year_month`` and ``total_revenue``; with no keys it is treated
as a single series. Each series is collected into one row with an array bounded by the number of
months. The models are array expressions, so they run in parallel across series within the JVM.

The models index by position: months without sales are skipped, not zero-filled. Forecasts cover
the calendar months after each series' own last month, and are neither rounded nor clamped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from tallyhouse.functions.dates import shift_month
from tallyhouse.functions.student_t import t_quantile

METHODS = ("linear", "smoothing")
DEFAULT_ALPHA = 0.3
DEFAULT_HORIZON = 3
ALPHA_GRID = tuple(percent / 100 for percent in range(10, 91, 5))


def collect_series(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per series with ordered ``values``, ``history_months`` and ``last_month``."""
    points = sort_array(collect_list(struct("year_month", "total_revenue")))
    series = monthly.groupBy(*keys).agg(
        points["total_revenue"].alias("values"),
        count("*").alias("history_months"),
        F.max("year_month").alias("last_month"),
    )
    return series.filter(col("history_months") > 0)


def explode_future_months(
    series: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Explode each row into one per forecast ``step`` and ``year_month`` after ``last_month``."""
    steps = series.withColumn("step", _explode_steps(horizon))
    return steps.withColumn("year_month", shift_month("last_month", col("step")))


def forecast_linear(
    monthly: DataFrame, keys: Sequence[str] = (), horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Extrapolate each series' least-squares trend. A one-month series gets a flat forecast."""
    return _build_forecasts(
        _add_linear_trend(collect_series(monthly, keys)),
        keys,
        horizon,
        _extrapolate_trend("step"),
    )


def forecast_smoothing(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = DEFAULT_ALPHA,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast with simple exponential smoothing. ``alpha`` is the weight of the latest month."""
    return _build_forecasts(
        _add_smoothed_level(collect_series(monthly, keys), alpha),
        keys,
        horizon,
        col("level"),
    )


def forecast_with_history(
    monthly: DataFrame,
    method: str,
    keys: Sequence[str] = (),
    alpha: float = DEFAULT_ALPHA,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return the union of historical and forecast months, labeled by ``kind``."""
    if method == "linear":
        forecasts = forecast_linear(monthly, keys, horizon)
    elif method == "smoothing":
        forecasts = forecast_smoothing(monthly, keys, alpha, horizon)
    else:
        raise ValueError(f"Unknown method {method!r}; choose from {', '.join(METHODS)}")

    def select_output(df: DataFrame, kind: str, revenue_col: str) -> DataFrame:
        return df.select(
            *keys,
            lit(method).alias("method"),
            "year_month",
            lit(kind).alias("kind"),
            col(revenue_col).alias("revenue"),
        )

    history = select_output(monthly, "history", "total_revenue")
    return history.unionByName(select_output(forecasts, "forecast", "forecast_revenue"))


def forecast_intervals(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    level_pct: int = 95,
) -> DataFrame:
    """Return linear forecasts with prediction intervals for series with at least three months."""
    months = col("history_months")
    squared_errors = transform(
        "values", lambda value, position: (value - _evaluate_trend(position)) ** 2
    )
    series = _add_linear_trend(
        collect_series(monthly, keys).filter(months >= 3)
    ).withColumn(
        "spread",
        t_quantile(0.5 + level_pct / 200, months - 2)
        * sqrt(_array_sum(squared_errors) / (months - 2)),
    )
    distance = _centre_position(months - 1 + col("step"))
    margin = col("spread") * sqrt(
        1 + 1 / months + distance**2 / _position_sum_of_squares()
    )
    forecast = _extrapolate_trend("step")
    return explode_future_months(series, horizon).select(
        *keys,
        "step",
        "year_month",
        forecast.alias("forecast_revenue"),
        (forecast - margin).alias(f"lower_{level_pct}"),
        (forecast + margin).alias(f"upper_{level_pct}"),
    )


def backtest(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = DEFAULT_ALPHA,
    horizon: int = DEFAULT_HORIZON,
    min_history: int = 6,
) -> DataFrame:
    """Score both methods per horizon on expanding windows of at least ``min_history`` months."""
    training_windows = (
        collect_series(monthly, keys)
        .filter(col("history_months") > min_history)
        .select(*keys, col("values").alias("observed"))
        .withColumn(
            "history_months", explode(sequence(lit(min_history), size("observed") - 1))
        )
        .withColumn("values", F.slice("observed", 1, col("history_months")))
    )
    actual = get("observed", (col("history_months") + col("horizon") - 1).cast("int"))
    return (
        _add_smoothed_level(_add_linear_trend(training_windows), alpha)
        .withColumn("horizon", _explode_steps(horizon))
        .filter(actual.isNotNull())
        .withColumns(
            {
                "linear": actual - _extrapolate_trend("horizon"),
                "smoothing": actual - col("level"),
            }
        )
        .unpivot([*keys, "horizon"], list(METHODS), "method", "error")
        .groupBy(*keys, "method", "horizon")
        .agg(
            count("*").alias("forecast_count"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
        )
    )


def search_alpha(
    monthly: DataFrame, keys: Sequence[str] = (), alphas: Sequence[float] = ALPHA_GRID
) -> DataFrame:
    """Grid-search the alpha that minimizes each series' one-step-ahead squared error.

    Series with fewer than three months are skipped. Errors within floating-point tolerance are
    treated as ties, which resolve to the smallest alpha.
    """
    grid = lit(sorted(_validate_alpha(alpha) for alpha in alphas))
    error_threshold = array_min("trials.squared_error") * (1 + 1e-9) + 1e-9
    best_trial = F.filter(
        "trials", lambda trial: trial["squared_error"] <= error_threshold
    )[0]
    return (
        collect_series(monthly, keys)
        .filter(col("history_months") >= 3)
        .withColumn(
            "trials",
            transform(grid, lambda a: _exponential_smoothing(a).withField("alpha", a)),
        )
        .withColumn("best", best_trial)
        .select(
            *keys,
            "history_months",
            col("best.alpha").alias("best_alpha"),
            "best.squared_error",
            col("best.level").alias("forecast_revenue"),
        )
    )


def _build_forecasts(
    series: DataFrame, keys: Sequence[str], horizon: int, forecast: Column
) -> DataFrame:
    return explode_future_months(series, horizon).select(
        *keys,
        "step",
        "year_month",
        "history_months",
        forecast.alias("forecast_revenue"),
    )


def _explode_steps(horizon: int) -> Column:
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    return explode(sequence(lit(1), lit(horizon).cast("long")))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _centre_position(position: Column) -> Column:
    return position - (col("history_months") - 1) / 2


def _position_sum_of_squares() -> Column:
    """Return the sum of squared deviations of the positions from their mean."""
    months = col("history_months")
    return (months**3 - months) / 12


def _add_linear_trend(series: DataFrame) -> DataFrame:
    """Add the least-squares ``slope`` and ``mean`` (the fitted value at the series midpoint)."""
    cross_products = transform(
        "values", lambda value, position: value * _centre_position(position)
    )
    return series.withColumns(
        {
            "mean": _array_sum(col("values")) / col("history_months"),
            "slope": zeroifnull(
                try_divide(_array_sum(cross_products), _position_sum_of_squares())
            ),
        }
    )


def _evaluate_trend(position: Column) -> Column:
    return col("mean") + col("slope") * _centre_position(position)


def _extrapolate_trend(step_col: str) -> Column:
    return _evaluate_trend(col("history_months") - 1 + col(step_col))


def _add_smoothed_level(series: DataFrame, alpha: float) -> DataFrame:
    return series.withColumn(
        "level", _exponential_smoothing(lit(_validate_alpha(alpha)))["level"]
    )


def _exponential_smoothing(alpha: Column) -> Column:
    """Return a struct of the final ``level`` and the total one-step-ahead ``squared_error``."""

    def make_state(level: Column, squared_error: Column) -> Column:
        return struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(acc: Column, value: Column) -> Column:
        level = alpha * value + (1 - alpha) * acc["level"]
        return make_state(level, acc["squared_error"] + (value - acc["level"]) ** 2)

    remaining_values = F.slice("values", 2, size("values"))
    return aggregate(
        remaining_values, make_state(get("values", 0), lit(0.0)), update_state
    )


def _validate_alpha(alpha: float) -> float:
    if not 0 < alpha <= 1:
        raise ValueError("Alpha must be above 0 and at most 1")
    return float(alpha)
