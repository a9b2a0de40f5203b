"""Row-level diffs and revenue restatements for corrected monthly files.

``reissues`` holds complete monthly files, identified by ``file_month`` and an ``issue_no`` of 2 or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import Feed
from fareline.functions.numbers import amount_difference, sum_or_zero, to_amount
from fareline.functions.times import REPORTED_YEARS, Period, month_start
from fareline.models.core import ROUTE_KEY, join_zones
from fareline.models.staging import (
    TRIP_KEY,
    comparable,
    get_tiebreak_columns,
    select_keyed_rows,
)
from fareline.sources.scratch import create_small_df

_EDITION_KEY = ["file_month", "issue_no"]
_EDITION_SCHEMA = "file_month date, issue_no int"


def _list_editions(reissues: DataFrame) -> list[tuple]:
    """Return sorted (month, issue) pairs, collecting only one row per corrected file regardless of its size."""
    return sorted(
        tuple(row) for row in reissues.select(*_EDITION_KEY).distinct().collect()
    )


def diff_editions(
    first_issues: DataFrame, reissues: DataFrame, feed: Feed
) -> DataFrame:
    """Count the unchanged, added and removed rows in each corrected file relative to its previous edition.

    Files are compared as multisets of whole rows, so a changed row counts as one removal and one addition.
    Months that were never corrected are not read.
    """
    diff_sides, previous_issues = [], {}
    for month, issue in _list_editions(reissues):
        diff_sides += [
            (month, previous_issues.get(month, 1), issue, False),
            (month, issue, issue, True),
        ]
        previous_issues[month] = issue
    comparisons = create_small_df(
        reissues.sparkSession,
        diff_sides,
        f"{_EDITION_SCHEMA}, compared int, is_new boolean",
    )
    originals = first_issues.filter(
        F.col("file_month").isin(list(previous_issues))
    ).withColumn("issue_no", F.lit(1))
    return (
        originals.unionByName(reissues)
        .join(comparisons, _EDITION_KEY)
        .groupBy(*feed.table_columns, "compared")
        .agg(
            F.count_if("is_new").alias("now"),
            F.count_if(~F.col("is_new")).alias("before"),
        )
        .groupBy("file_month", F.col("compared").alias("issue_no"))
        .agg(
            F.expr("sum(least(before, now)) AS rows_unchanged"),
            F.expr("sum(greatest(now - before, 0)) AS rows_added"),
            F.expr("sum(greatest(before - now, 0)) AS rows_removed"),
        )
    )


def compute_restated_revenue(
    first_issues: DataFrame,
    reissues: DataFrame,
    feed: Feed,
    zones: DataFrame,
    period: Period = REPORTED_YEARS,
) -> DataFrame:
    """Return the months and pickup boroughs whose trip count or revenue differs between first and latest editions.

    A corrected row may have duplicates in any other file, so both versions are staged in full.
    A single shuffle deduplicates both, keeping the top-ranked row per key before and after the corrections.
    """
    latest_issues = dict(_list_editions(reissues))
    latest_keys = create_small_df(
        reissues.sparkSession, latest_issues.items(), _EDITION_SCHEMA
    )
    raw = first_issues.withColumn("issue_no", F.lit(1)).unionByName(
        reissues.join(latest_keys, _EDITION_KEY, "semi")
    )
    is_original = F.col("issue_no") == 1
    is_current = ~is_original | ~F.col("file_month").isin(list(latest_issues))
    trip = F.struct(
        *[
            comparable(column).alias(column)
            for column in get_tiebreak_columns([*ROUTE_KEY, "total_amount"])
        ]
    )
    deduplicated = (
        select_keyed_rows(raw, feed, carried=_EDITION_KEY)
        .filter(period.holds())
        .groupBy(*TRIP_KEY)
        .agg(
            F.max(F.when(is_original, trip)).alias("old"),
            F.max(F.when(is_current, trip)).alias("new"),
        )
        .selectExpr(
            "pickup_datetime", "stack(2, false, old, true, new) AS (after, trip)"
        )
        .select("pickup_datetime", "after", "trip.*")
    )
    is_after = F.col("after")
    return (
        join_zones(deduplicated, zones)
        .groupBy(month_start().alias("pickup_month"), "pickup_borough")
        .agg(
            F.count_if(~is_after).alias("trips_before"),
            F.count_if(is_after).alias("trips_after"),
            sum_or_zero(F.when(~is_after, to_amount("total_amount"))).alias(
                "revenue_before"
            ),
            sum_or_zero(F.when(is_after, to_amount("total_amount"))).alias(
                "revenue_after"
            ),
        )
        .withColumn(
            "revenue_change",
            amount_difference(F.col("revenue_after"), F.col("revenue_before")),
        )
        .filter("trips_before != trips_after OR revenue_before != revenue_after")
    )
