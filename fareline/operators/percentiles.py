"""Exact percentiles computed without holding an entire group in memory.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module instead counts
equal values before the shuffle and uses cumulative counts over the sorted values to find the target positions.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.combine import join_null_safe

# Each bucket's width is about 0.1% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *,
    interpolate: bool = True,
    banded: bool = False,
) -> DataFrame:
    """Return one row per group with its non-null count (``trips``) and a percentile column per entry in ``percents``.

    Percentile K is at zero-based position ``(n - 1) * K / 100`` in ascending order. Fractional positions
    are interpolated linearly, or take the lower value if ``interpolate`` is False.

    By default a single task sorts each group's distinct values, which suits low-cardinality data such as
    whole seconds. Set ``banded`` when cardinality grows with the row count: each group is then split into
    narrow value buckets, and only the buckets containing a target position are sorted.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count(value_col).alias("_count"))
    if banded:
        ranked = _rank_in_target_buckets(counts, keys, value_col, percents.values())
    else:
        ranked = _with_running_counts(counts, keys, value_col)

    def percentile_expr(percent: int) -> Column:
        position = _percentile_position(percent)
        lower, upper = (
            F.max(F.when(F.col("_before") <= pos, F.col(value_col)))
            for pos in (position, position + 1)
        )
        if not interpolate:
            return lower
        fraction = (F.max("_total") - 1) * percent % 100 / 100
        return (
            lower.cast("double")
            + (upper.cast("double") - lower.cast("double")) * fraction
        )

    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("trips"),
        *[percentile_expr(percent).alias(name) for name, percent in percents.items()],
    )


def log_bucket(
    value_col: str, buckets_per_log_unit: int = _BUCKETS_PER_LOG_UNIT
) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the value and has low cardinality at any scale."""
    return F.expr(
        f"floor(signum({value_col}) * log1p(abs(cast({value_col} AS double))) * {buckets_per_log_unit})"
    )


def _percentile_position(percent: int) -> Column:
    return F.expr(f"greatest(_total - 1, 0) * {percent} div 100")


def _with_running_counts(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_before": F.sum("_count").over(running_window) - F.col("_count"),
            "_total": F.sum("_count").over(full_window),
        }
    )


def _rank_in_target_buckets(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Iterable[int]
) -> DataFrame:
    bucket_keys = [*keys, "_band"]
    counts = counts.withColumn("_band", log_bucket(value_col))
    buckets = _with_running_counts(
        counts.groupBy(*bucket_keys).agg(F.sum("_count").alias("_count")), keys, "_band"
    )
    first = F.col("_before")
    last = F.col("_before") + F.col("_count") - 1
    has_target = reduce(
        operator.or_,
        (
            _percentile_position(percent).between(first - 1, last)
            for percent in percents
        ),
    )
    target_buckets = buckets.filter(has_target | (F.col("_total") == 0)).drop("_count")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_null_safe(counts, target_buckets, bucket_keys).withColumn(
        "_before",
        F.col("_before") + F.sum("_count").over(running_window) - F.col("_count"),
    )
