"""Source feed monitoring: missing files, volume anomalies, meter faults and late-arriving trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.feeds import Feed
from fareline.functions.numbers import comparable_amount, to_integer
from fareline.functions.times import (
    duration_seconds,
    month_start,
    calendar_months_between,
)
from fareline.models.staging import TRIP_KEY, select_keyed_rows
from fareline.sources.scratch import create_small_df

_LOOKBACK_MONTHS = 3

# Maps each meter fault to the SQL predicate that detects it.
METER_FAULTS = {
    "clock_reset": "pickup = first_midnight",
    "no_duration": "seconds <= 0",
    "left_running": "seconds > 12 * 3600",
    "no_distance": "miles <= 0 AND fare > 0",
    "too_fast": "seconds > 0 AND miles * 3600 > seconds * 100",
}


def file_volumes(raw: DataFrame, feed: Feed, tolerance: float = 0.25) -> DataFrame:
    """Compare rows per day for each expected or received month with the mean of the previous three files.

    ``status`` is ``missing`` if there are no rows, ``low`` or ``high`` outside the tolerance, and otherwise ``usual``.
    This flags truncated or duplicated files before they reach a revenue report.
    """
    expected = create_small_df(
        raw.sparkSession,
        [(month, 0) for month in feed.months],
        "file_month date, count bigint",
    )
    # Put missing months in a separate window partition to exclude them from the rolling baseline.
    lookback = (
        Window.partitionBy(F.col("row_count") > 0)
        .orderBy("file_month")
        .rowsBetween(-_LOOKBACK_MONTHS, -1)
    )
    rate = F.col("rows_per_day")
    baseline = F.col("usual_rows_per_day")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(rate < baseline * (1 - tolerance), "low")
        .when(rate > baseline * (1 + tolerance), "high")
        .otherwise("usual")
    )
    return (
        raw.groupBy("file_month")
        .count()
        .unionByName(expected)
        .groupBy("file_month")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "rows_per_day", F.col("row_count") / F.day(F.last_day("file_month"))
        )
        .withColumn("usual_rows_per_day", F.nullifzero(F.avg(rate).over(lookback)))
        .withColumn("status", status)
    )


def meter_faults(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count total records, records with each fault and records with any fault, per monthly cab file and vendor."""
    records = raw.select(
        "file_month",
        to_integer(feed.sender).alias("vendorid"),
        F.col(feed.pickup).alias("pickup"),
        month_start(feed.pickup).cast("timestamp_ntz").alias("first_midnight"),
        duration_seconds(feed.pickup, feed.dropoff).alias("seconds"),
        comparable_amount("trip_distance").alias("miles"),
        comparable_amount("fare_amount").alias("fare"),
    )
    conditions = METER_FAULTS | {
        "faulty": " OR ".join(f"({condition})" for condition in METER_FAULTS.values())
    }
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return records.groupBy("file_month", "vendorid").agg(
        F.count("*").alias("records"), *counts
    )


def reporting_lags(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count newly reported cab trips by pickup month and ``lag_months``, with the cumulative share reported.

    This shows how long to wait before treating a month's figures as final. Duplicates are counted once.
    Out-of-range pickup times are grouped under their own months, and missing ones under null.
    """
    trips = select_keyed_rows(raw, feed, carried=["file_month"])
    window = Window.partitionBy("pickup_month")
    cumulative_share = F.sum("new_trips").over(window.orderBy("lag_months")) / F.sum(
        "new_trips"
    ).over(window)
    return (
        trips.groupBy(*TRIP_KEY)
        .agg(F.min("file_month").alias("first_file"))
        .withColumn("pickup_month", month_start())
        .groupBy(
            "pickup_month",
            calendar_months_between(F.col("pickup_month"), F.col("first_file")).alias(
                "lag_months"
            ),
        )
        .agg(F.count("*").alias("new_trips"))
        .withColumn("share_known", cumulative_share)
    )
