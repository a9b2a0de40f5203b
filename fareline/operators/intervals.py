"""Interval overlap and sessionization, bucketed by time so that a hot key is not processed by a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.times import epoch_seconds

_SLICE_SECONDS = 900


def daily_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the ``peak`` number of concurrent intervals per key and ``day``, and when it first occurs (``peak_at``).

    Intervals are half-open, ``[start, end)``, and must be non-empty and at most 24 hours long. An interval
    that crosses midnight is reopened at midnight, so days can be computed independently. Running sums are
    computed per 15-minute slice, then offset by the totals of that day's earlier slices.
    """
    deltas = intervals.selectExpr(
        *keys,
        f"stack(3, {start_col}, 1, {end_col}, -1,"
        f" if(to_date({end_col}) > to_date({start_col}), cast(to_date({end_col}) AS timestamp_ntz), NULL), 1) AS (instant, change)",
    )
    net_deltas = (
        deltas.filter("instant IS NOT NULL")
        .groupBy("instant", *keys)
        .agg(F.sum("change").alias("change"))
        .withColumn("slice", F.floor(epoch_seconds("instant") / _SLICE_SECONDS))
    )
    slice_window = (
        Window.partitionBy("slice", *keys)
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slices = (
        net_deltas.withColumn("rise", F.sum("change").over(slice_window))
        .groupBy("slice", *keys)
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min_by("instant", F.struct(-F.col("rise"), "instant")).alias("instant"),
        )
        .withColumn("day", F.to_date("instant"))
    )
    day_window = (
        Window.partitionBy("day", *keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        slices.withColumn(
            "level", F.sum("change").over(day_window) - F.col("change") + F.col("rise")
        )
        .groupBy("day", *keys)
        .agg(
            F.max("level").alias("peak"),
            F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("peak_at"),
        )
        .filter("peak > 0")
    )


def build_activity_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span (``first_at``, ``last_at``, ``events``) per key and time bucket of length ``gap``.

    Events in the same bucket are less than ``gap`` apart, so they belong to the same session. Each key
    produces at most one span per bucket, regardless of its event count.
    """
    time_bucket = F.floor(epoch_seconds(time_col) / int(gap.total_seconds()))
    return (
        events.groupBy(key, time_bucket.alias("slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart. The output can be merged again."""
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("first_at") - prev_max_end > F.lit(gap))
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
