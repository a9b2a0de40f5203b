"""Tip metrics per pickup borough, computed from raw cab records including duplicates and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.numbers import rounded_share, to_amount


def tip_totals_by_location(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the additive totals for both tip metrics by pickup location ID and ``extra_keys``."""
    # Spark treats NaN as greater than any number, so exclude it explicitly.
    has_tip = F.expr("tip_amount > 0 AND NOT isnan(tip_amount)")
    return trips.groupBy("pulocationid", *extra_keys).agg(
        F.sum(to_amount("tip_amount")).alias("tips"),
        F.sum(to_amount("fare_amount")).alias("fares"),
        F.count_if(has_tip).alias("tipped"),
        F.count("*").alias("trips"),
    )


def tip_metrics_by_borough(location_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up location totals into the tip-to-fare ratio and share of tipped trips per borough.

    Both are ratios of sums, not means of ratios. Locations without a borough are grouped under null.
    """
    return (
        location_totals.join(
            zones, F.col("pulocationid") == F.col("locationid"), "left"
        )
        .groupBy(F.col("borough").alias("pickup_borough"))
        .agg(
            rounded_share(F.sum("tips"), F.sum("fares")).alias("prop_tipped_amount"),
            rounded_share(F.sum("tipped"), F.sum("trips")).alias("prop_trips_w_tips"),
            F.sum("trips").alias("nrows"),
        )
    )


def borough_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute both tip metrics per pickup borough, pre-aggregating to one row per location ID before the join."""
    return tip_metrics_by_borough(tip_totals_by_location(trips), zones)
