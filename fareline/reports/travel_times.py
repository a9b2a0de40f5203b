"""Trip duration and speed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import FHV, LOCATION_COLUMNS
from fareline.functions.times import (
    REPORTED_YEARS,
    Period,
    duration_seconds,
    iso_weekday,
)
from fareline.models.core import ROUTE_KEY
from fareline.models.serving import route_travel_p90
from fareline.operators.clipping import sigma_clip
from fareline.operators.percentiles import exact_percentiles
from fareline.operators.ranking import top_n_per_group
from fareline.sources.scratch import stored


def with_trip_duration(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup or dropoff timestamp and add ``duration_seconds``."""
    complete_trips = trips.filter(
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
    )
    return complete_trips.withColumn("duration_seconds", duration_seconds())


def monthly_route_p90(fhv_trips: DataFrame) -> DataFrame:
    """Compute the exact p90 FHV trip duration per route and month, ignoring trips with missing timestamps."""
    return route_travel_p90(with_trip_duration(fhv_trips))


def slowest_destinations(fhv_trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` destinations by p90 trip duration per pickup zone and month, including ties."""
    route_p90 = monthly_route_p90(fhv_trips).drop("pickup_zone", "dropoff_zone")
    return top_n_per_group(route_p90, ["pulocationid", "year", "month"], "p90", top_n)


def trips_slower_than_p90(fhv_trips: DataFrame, work_dir: str) -> DataFrame:
    """Return FHV trips whose duration exceeds the p90 for their route and month.

    The percentiles are materialized in ``work_dir`` first, so Spark has size statistics and can broadcast
    them when small enough. This avoids shuffling trips by route, which would be skewed by busy routes.
    """
    join_keys = ["year", "month", *LOCATION_COLUMNS]
    thresholds = stored(
        monthly_route_p90(fhv_trips).select(*join_keys, "p90"), f"{work_dir}/route_p90"
    )
    return (
        with_trip_duration(fhv_trips)
        .join(thresholds, join_keys)
        .filter("duration_seconds > p90")
        .select(
            FHV.sender,
            FHV.pickup,
            FHV.dropoff,
            *LOCATION_COLUMNS,
            "duration_seconds",
            "p90",
        )
    )


def speed_by_hour(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute median and p10 cab speed in mph per pickup borough, weekday and hour."""
    speeds = (
        with_trip_duration(facts.filter(period.holds()))
        .filter("duration_seconds > 0 AND trip_distance > 0")
        .select(
            "pickup_borough",
            iso_weekday("pickup_datetime").alias("weekday"),
            F.hour("pickup_datetime").alias("hour"),
            F.expr("3600 * double(trip_distance) / duration_seconds AS mph"),
        )
    )
    group_keys = ["pickup_borough", "weekday", "hour"]
    return exact_percentiles(
        speeds, group_keys, "mph", {"median_mph": 50, "p10_mph": 10}, banded=True
    )


def clipped_route_durations(facts: DataFrame) -> DataFrame:
    """Compute mean trip duration per route after sigma clipping outliers, such as meters left running."""
    return sigma_clip(
        with_trip_duration(facts), ROUTE_KEY, "duration_seconds"
    ).selectExpr(
        *ROUTE_KEY,
        "rows AS trips",
        "kept AS kept_trips",
        "mean AS mean_seconds",
        "lowest AS min_seconds",
        "highest AS max_seconds",
    )
