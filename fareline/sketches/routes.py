"""Approximate route duration percentiles and frequent routes (heavy hitters)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import LOCATION_COLUMNS
from fareline.models.core import ROUTE_KEY
from fareline.reports.travel_times import with_trip_duration


def estimate_route_durations(trips: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate median and p90 trip duration per route, with a rank error of at most ``1 / accuracy``."""
    duration_percentiles = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        with_trip_duration(trips)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"), duration_percentiles.alias("seconds"))
        .selectExpr(
            *ROUTE_KEY,
            "trips",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
        )
    )


def busiest_routes(raw: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of the rows with both location IDs.

    Route cardinality is low enough for map-side aggregation, so the counts are exact.
    """
    counts = (
        raw.dropna(subset=list(LOCATION_COLUMNS))
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    return counts.filter(
        F.col("trips") * share_denominator >= counts.agg(F.sum("trips")).scalar()
    )
