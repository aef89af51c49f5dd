"""Exact medians and percentiles for groups of any size.

Rows are first aggregated into value counts. For prices this usually leaves few enough rows to use
Spark's built-in ``percentile``. That function holds all distinct values of a group in one task's
memory, so larger tables are aggregated into a histogram with a bounded number of log-scale
buckets instead. The histogram identifies the bucket containing each target rank. That bucket is
subdivided until its distinct values fit in one task, and only then are they sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, percentile, when

from tallyhouse.operators.columns import all_not_null
from tallyhouse.settings import SINGLE_TASK_ROWS
from tallyhouse.workspace import materialize_with_metrics

# Relative bucket width is 0.4%. Prices from one cent to a million use at most 3,600 buckets.
_BUCKETS_PER_LOG_UNIT = 256

# An oversized bucket is split into this many equal-width sub-buckets.
_NUM_SUB_BUCKETS = 1024


@dataclass(frozen=True)
class ValueCounts:
    """A materialized frequency ``table`` of group keys, ``value`` and row count (``weight``).

    Statistics can be grouped by any subset of the keys. Rows with a null value or a null grouping
    key are excluded.
    """

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], value_col: str) -> ValueCounts:
        """Count the occurrences of each value of ``value_col`` within each group."""
        grouped = df.groupBy(*keys, col(value_col).alias("value"))
        return cls.from_counts(grouped.agg(count("*").alias("weight")))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> ValueCounts:
        """Build from pre-aggregated counts. Small tables use one partition to avoid shuffles."""
        table, metrics = materialize_with_metrics(counts, rows=count("*"))
        is_small = metrics["rows"] <= SINGLE_TASK_ROWS.of(counts.sparkSession)
        return cls(table.coalesce(1) if is_small else table, is_small)

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> ValueCounts:
        """Return a copy with ``transform`` applied to the table. It must not add rows."""
        return replace(self, table=transform(self.table))

    def medians(self, keys: Sequence[str], output_col: str) -> DataFrame:
        """Return each group's median as ``output_col``. Even counts average the middle two."""
        return self.percentiles(keys, {output_col: 0.5})

    def percentiles(
        self, keys: Sequence[str], fractions: Mapping[str, float]
    ) -> DataFrame:
        """Return each group's named percentiles, linearly interpolated between adjacent values."""
        if self.small:
            weight = col("weight")
            aggregates = (
                percentile("value", p, weight).alias(name)
                for name, p in fractions.items()
            )
            return self._present(keys).groupBy(*keys).agg(*aggregates).dropna()
        ranks, select_exprs = {}, []
        for name, fraction in fractions.items():
            position = f"((total - 1) * {fraction!r}D)"
            low = f"{name}_low"
            high = f"{name}_high"
            ranks |= {low: f"floor({position})", high: f"ceil({position})"}
            interpolated = f"{low} * (1 - {position} % 1) + {high} * ({position} % 1)"
            select_exprs.append(f"if({low} = {high}, {low}, {interpolated}) AS {name}")
        return self.values_at_ranks(keys, ranks).selectExpr(*keys, *select_exprs)

    def values_at_ranks(
        self, keys: Sequence[str], ranks: Mapping[str, str]
    ) -> DataFrame:
        """Return each group's number of values as ``total``, and its value at each named rank.

        Ranks are zero-based, in ascending order, and given as SQL expressions over ``total``.
        """
        bucket_expr = f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS cell"
        bucketed = self._present(keys).selectExpr(
            *keys,
            "value",
            "weight",
            bucket_expr,
            "0L AS below",
            "bigint(NULL) AS total",
        )
        bucket_keys = [*keys, "below", "cell"]
        while True:
            rank_buckets, metrics = materialize_with_metrics(
                _find_rank_buckets(bucketed, keys, ranks), most=F.max("values")
            )
            bucketed = bucketed.drop("total").join(
                rank_buckets.hint("shuffle_hash"), bucket_keys
            )
            if (metrics["most"] or 0) <= SINGLE_TASK_ROWS.of(bucketed.sparkSession):
                break
            scaled_value = "coalesce(try_divide(value - lowest, highest - lowest), 0)"
            sub_bucket_exprs = (
                f"floor({scaled_value} * {_NUM_SUB_BUCKETS}) AS cell",
                "up_to - size AS below",
            )
            bucketed = bucketed.selectExpr(
                *keys, "value", "weight", *sub_bucket_exprs, "total"
            )

        value_window = Window.partitionBy(*bucket_keys).orderBy("value")
        aggregates = (
            expr(f"min(value) FILTER (WHERE up_to - size + in_cell > {rank}) AS {name}")
            for name, rank in ranks.items()
        )
        return (
            bucketed.withColumn("in_cell", F.sum("weight").over(value_window))
            .groupBy(*keys, "total")
            .agg(*aggregates)
        )

    def _present(self, keys: Sequence[str]) -> DataFrame:
        return self.table.filter(all_not_null(*keys, "value"))


def _find_rank_buckets(
    bucketed: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return the buckets containing a target rank. ``below`` is the parent bucket's rank offset."""
    bucket_window = Window.partitionBy(*keys, "below").orderBy("cell")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "below", "total", "cell")
        .agg(
            F.sum("weight").alias("size"),
            when(F.min("value") < F.max("value"), count("*")).alias("values"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumns(
            {
                "up_to": col("below") + F.sum("size").over(bucket_window),
                "total": coalesce("total", F.sum("size").over(unbounded_window)),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN up_to - size AND up_to - 1" for rank in ranks.values()
            )
        )
    )
