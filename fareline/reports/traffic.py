"""Trip volume reports by location, time, service and dispatching base."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.text import normalize_base_number
from fareline.functions.times import (
    REPORTED_YEARS,
    Period,
    iso_weekday,
    month_start,
    calendar_months_between,
)
from fareline.operators.intervals import daily_peak_overlap
from fareline.operators.periods import share_of_group_total

# The year covered by both the FHV feed and the cab feeds.
FOR_HIRE_YEAR = Period.years(2019)


def service_shares(trips: DataFrame, period: Period = FOR_HIRE_YEAR) -> DataFrame:
    """Compute each service's trip count and market share per month and pickup borough."""
    return (
        trips.filter(period.holds())
        .groupBy(month_start().alias("pickup_month"), "pickup_borough", "service_type")
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "trip_share",
            share_of_group_total("trips", ["pickup_month", "pickup_borough"]),
        )
    )


def zone_flow_by_hour(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Count pickups and dropoffs per zone, weekday and hour. ``net_inflow`` is dropoffs minus pickups."""
    trip_events = facts.filter(period.holds()).selectExpr(
        "stack(2, true, pickup_locationid, pickup_datetime, false, dropoff_locationid, dropoff_datetime)"
        " AS (is_pickup, locationid, moment)"
    )
    return (
        trip_events.filter("moment IS NOT NULL")
        .groupBy(
            "locationid",
            iso_weekday("moment").alias("weekday"),
            F.hour("moment").alias("hour"),
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def peak_trips_under_way(
    facts: DataFrame, period: Period = REPORTED_YEARS
) -> DataFrame:
    """Compute peak concurrent trips per service and day, a lower bound on fleet size.

    Trips with a non-positive duration or lasting over 24 hours are excluded as clock errors.
    """
    period_with_lookback = replace(period, start=period.start - timedelta(days=1))
    valid_trips = facts.filter(period_with_lookback.holds()).filter(
        "dropoff_datetime > pickup_datetime AND dropoff_datetime - pickup_datetime <= INTERVAL 24 HOURS"
    )
    return (
        daily_peak_overlap(
            valid_trips, ["service_type"], "pickup_datetime", "dropoff_datetime"
        )
        .filter(period.holds("day"))
        .selectExpr("service_type", "day AS trip_date", "peak AS peak_trips", "peak_at")
    )


def base_activity(raw_fhv: DataFrame, period: Period = FOR_HIRE_YEAR) -> DataFrame:
    """Count monthly trips, active days and shared rides per dispatching base.

    ``borrowed_trips`` counts trips by vehicles affiliated with another base.
    ``silent_months`` counts the months without trips since the base's previous active month.
    """
    trips = raw_fhv.filter(period.holds()).withColumn(
        "base", normalize_base_number("dispatching_base_num")
    )
    month_window = Window.partitionBy("base").orderBy("pickup_month")
    return (
        trips.filter("base IS NOT NULL")
        .groupBy("base", month_start().alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(pickup_datetime))))) AS active_days"
            ),
            F.count_if(F.col("sr_flag") > 0).alias("shared_trips"),
            F.count_if(
                normalize_base_number("affiliated_base_number") != F.col("base")
            ).alias("borrowed_trips"),
        )
        .withColumn(
            "silent_months",
            calendar_months_between(
                F.lag("pickup_month").over(month_window), F.col("pickup_month")
            )
            - 1,
        )
    )
