"""Serving models: the three reports materialized by every build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.numbers import to_amount
from fareline.functions.text import CARD, CASH
from fareline.functions.times import REPORTED_YEARS, Period, duration_seconds
from fareline.models.core import filter_by_pickup_period
from fareline.operators.percentiles import exact_percentiles
from fareline.operators.periods import with_yoy_growth
from fareline.operators.ranking import top_n_per_group

FARE_PERCENTS = {"p97": 97, "p95": 95, "p90": 90}

# Default pickup zones (lowercase) for the slowest destinations report.
WATCHED_ZONES = ("velmora airport", "noquay", "tarnwick east")


def quarterly_revenue(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute revenue per quarter and service, with prior-year revenue for that quarter and year-over-year growth."""
    totals = (
        filter_by_pickup_period(facts, period)
        .groupBy(
            F.year("pickup_datetime").alias("year"),
            F.quarter("pickup_datetime").alias("quarter"),
            "service_type",
        )
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return with_yoy_growth(
        totals, ["service_type", "quarter"], "revenue", "revenue_last_q"
    )


def valid_fares(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Return service, year, month and fare for cash or card trips with a positive fare and distance."""
    return (
        filter_by_pickup_period(facts, period)
        .filter(
            f"payment_type IN ({CARD}, {CASH}) AND fare_amount > 0 AND trip_distance > 0"
        )
        .selectExpr(
            "service_type",
            "year(pickup_datetime) AS year",
            "month(pickup_datetime) AS month",
            "fare_amount",
        )
    )


def fare_percentiles(
    facts: DataFrame, period: Period = REPORTED_YEARS, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate upper fare percentiles per service and month using a bounded-size sketch.

    Each result is an observed fare with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = [percent / 100 for percent in FARE_PERCENTS.values()]
    return (
        valid_fares(facts, period)
        .groupBy("service_type", "year", "month")
        .agg(F.percentile_approx("fare_amount", fractions, accuracy).alias("fares"))
        .withColumns(
            {
                name: to_amount(f"fares[{index}]")
                for index, name in enumerate(FARE_PERCENTS)
            }
        )
        .drop("fares")
    )


def route_travel_p90(fhv_trips: DataFrame) -> DataFrame:
    """Compute the exact p90 travel time in seconds per month and pickup/dropoff location id pair.

    ``trips`` counts trips with both timestamps; ``p90`` is null if there are none.
    """
    group_keys = [
        "year",
        "month",
        "pulocationid",
        "dolocationid",
        "pickup_zone",
        "dropoff_zone",
    ]
    durations_df = fhv_trips.withColumn("seconds", duration_seconds())
    return exact_percentiles(
        durations_df, group_keys, "seconds", {"p90": 90}
    ).withColumn("p90", F.round("p90", 4))


def nth_slowest_destinations(
    fhv_trips: DataFrame,
    pickup_zones: Sequence[str] = WATCHED_ZONES,
    year: int = 2019,
    month: int = 11,
    place: int = 2,
) -> DataFrame:
    """Return each pickup zone's destinations at rank ``place`` by descending p90 travel time in the given month.

    Zones are matched by name, so ids that share a name are ranked together. A tie at rank 1 skips rank 2.
    """
    zone_filter = F.lower("pickup_zone").isin([name.lower() for name in pickup_zones])
    routes = route_travel_p90(
        fhv_trips.filter(Period.month(year, month).holds() & zone_filter)
    )
    named_routes = routes.select("pickup_zone", "dropoff_zone", "p90").distinct()
    return (
        top_n_per_group(named_routes, ["pickup_zone"], "p90", place)
        .filter(F.col("place") == place)
        .drop("place")
    )
