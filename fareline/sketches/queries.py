"""Entry points that build estimates and the development sample from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.feeds import CAB_FEEDS, FEEDS
from fareline.models.tables import TripTables
from fareline.sketches import routes, sample, summaries
from fareline.sources.warehouse import Warehouse, publish


def approx_route_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p90 trip duration per route across all services and dates."""
    return routes.estimate_route_durations(
        TripTables(spark, data_dir).all_trips("dropoff_datetime")
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of a feed's trips."""
    return TripTables(spark, data_dir).per_feed(
        FEEDS, lambda raw, _: routes.busiest_routes(raw)
    )


def approx_distinct_trips_and_routes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write HyperLogLog sketches for each monthly cab file and estimate distinct trips and routes from them."""
    monthly_sketches = TripTables(spark, data_dir).per_feed(
        CAB_FEEDS, summaries.distinct_summaries
    )
    return summaries.estimate_distinct_counts(
        publish("monthly_distinct_summaries", monthly_sketches, warehouse)
    )


def merged_fare_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly KLL fare sketches and merge them to estimate quarterly and yearly percentiles."""
    monthly_sketches = summaries.build_fare_sketches(
        TripTables(spark, data_dir).fare_facts()
    )
    return summaries.estimate_fare_percentiles(
        publish("monthly_fare_summaries", monthly_sketches, warehouse)
    )


def stratified_dev_sample(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a deterministic 1% sample of the fact table, stratified by service, month and pickup borough.

    The stored table has all fact columns; the returned DataFrame lists the sampled trips and their weights.
    """
    stored_sample = sample.store_fact_sample(
        warehouse or Warehouse.fresh(spark), TripTables(spark, data_dir)
    )
    return stored_sample.select(
        "service_type",
        "tripid",
        "pickup_month",
        "pickup_borough",
        "total_amount",
        "weight",
    )
