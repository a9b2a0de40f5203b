"""Iterative three-sigma clipping of integer values, exact for any group size.

Spark counts each group's values once and aggregates them into buckets with cumulative counts, sums and sums
of squares. Values below about 130,000 get their own bucket; larger values share log-scale buckets, which
bounds the number of buckets per group regardless of row count. Each clipping iteration is then two binary
searches. If a bound falls inside a shared bucket, Spark filters the value counts by that bound and rebuckets.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.combine import join_null_safe, union_all
from fareline.operators.percentiles import log_bucket
from fareline.sources.scratch import reliable_checkpoint

_BUCKETS_PER_LOG_UNIT = 2**17
_SUMS = ("count", "total", "squares")
_RESULT_FIELDS = dict(
    rows="bigint",
    kept="bigint",
    mean="double",
    lowest="bigint",
    highest="bigint",
    settled="boolean",
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int = 3
) -> DataFrame:
    """Remove values more than ``sigmas`` population standard deviations from the group mean, until convergence.

    Returns one row per group with the non-null count (``rows``), the retained count (``kept``), and the
    ``mean``, ``lowest`` and ``highest`` of the retained values. All comparisons use integer arithmetic,
    and the input is scanned once.
    """
    counts = reliable_checkpoint(
        df.groupBy(*keys, F.col(value_col).alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    results = [_clip_buckets(counts, keys, sigmas)]
    while not (unconverged := results[-1].filter("NOT settled")).isEmpty():
        within_bounds = join_null_safe(counts, unconverged, keys).filter(
            "value BETWEEN lowest AND highest"
        )
        clipped = _clip_buckets(
            within_bounds.withColumnRenamed("rows", "all_rows"),
            [*keys, "all_rows"],
            sigmas,
        )
        results.append(clipped.drop("rows").withColumnRenamed("all_rows", "rows"))
    return union_all(results).filter("settled").drop("settled")


def _clip_buckets(counts: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    decimal_value = F.col("value").cast("decimal(14,0)")
    buckets = counts.groupBy(*keys, log_bucket("value", _BUCKETS_PER_LOG_UNIT)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("count").alias("count"),
        F.sum(decimal_value * F.col("count")).alias("total"),
        F.sum(decimal_value * decimal_value * F.col("count")).alias("squares"),
    )
    window = Window.partitionBy(*keys).orderBy("low")
    cumulative = buckets.withColumn(
        "band",
        F.struct("low", "high", *[F.sum(n).over(window).alias(n) for n in _SUMS]),
    )
    groups = cumulative.groupBy(*keys).agg(
        F.sort_array(F.collect_list("band")).alias("bands")
    )
    return reliable_checkpoint(
        groups.withColumn("outcome", _apply_clip_udf(F.col("bands"), sigmas)).select(
            *keys, "outcome.*"
        )
    )


def _apply_clip_udf(buckets: Column, sigmas: int) -> Column:
    # Nested functions are pickled by value, so executors do not need to import this package.
    def clip_batch(groups: pa.Array) -> pa.Array:
        bucket_mins, bucket_maxes, *prefix_sums = groups.values.flatten()
        bucket_mins, bucket_maxes = bucket_mins.to_numpy(), bucket_maxes.to_numpy()

        def clip_group(start: int, end: int) -> tuple:
            def sum_before(sums: pa.Array, index: int) -> int:
                return int(sums[index - 1].as_py()) if index > start else 0

            first, row_count = start, sum_before(prefix_sums[0], end)
            while True:
                count, total, sum_squares = (
                    sum_before(sums, end) - sum_before(sums, first)
                    for sums in prefix_sums
                )
                scaled_margin = math.isqrt(sigmas**2 * (count * sum_squares - total**2))
                lower = -((scaled_margin - total) // count)
                upper = (total + scaled_margin) // count
                converged = bool(
                    lower <= bucket_mins[first] and bucket_maxes[end - 1] <= upper
                )
                first, end = bisect_left(bucket_maxes, lower, first, end), bisect_right(
                    bucket_mins, upper, first, end
                )
                min_value = int(bucket_mins[first])
                max_value = int(bucket_maxes[end - 1])
                if converged or min_value < lower or max_value > upper:
                    return (
                        row_count,
                        count,
                        total / count,
                        max(lower, min_value),
                        min(upper, max_value),
                        converged,
                    )

        results = [
            clip_group(start, end)
            for start, end in pairwise(groups.offsets.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            list(zip(*results, strict=True)), list(_RESULT_FIELDS)
        )

    return F.arrow_udf(
        clip_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()),
    )(buckets)
