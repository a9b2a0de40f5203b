"""Report entry points that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.feeds import FHV, YELLOW
from fareline.models.tables import TripTables
from fareline.reports import revenue, tips, traffic, travel_times
from fareline.sources.scratch import new_scratch_path


def tip_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow cab tip-to-fare ratio per pickup borough, sorted descending with nulls first."""
    tables = TripTables(spark, data_dir)
    return (
        tips.borough_tips(tables.raw(YELLOW), tables.zones)
        .selectExpr("pickup_borough AS borough", "prop_tipped_amount", "nrows")
        .orderBy(F.desc_nulls_first("prop_tipped_amount"))
    )


def tipped_trip_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of yellow cab trips with a tip per pickup borough, sorted descending."""
    tables = TripTables(spark, data_dir)
    return (
        tips.borough_tips(tables.raw(YELLOW), tables.zones)
        .select("pickup_borough", "prop_trips_w_tips", "nrows")
        .orderBy(F.desc("prop_trips_w_tips"))
    )


def zone_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and year-over-year growth per pickup zone."""
    return revenue.zone_revenue_growth(
        TripTables(spark, data_dir).facts("total_amount")
    )


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and tips by payment type."""
    facts = TripTables(spark, data_dir).facts(
        "total_amount", "tip_amount", "payment_type_description"
    )
    return revenue.payment_mix(facts)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and fare per mile by pickup and dropoff borough."""
    return revenue.borough_flows(
        TripTables(spark, data_dir).facts(
            "total_amount", "fare_amount", "trip_distance"
        )
    )


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue per service and month."""
    return revenue.top_routes(TripTables(spark, data_dir).facts("total_amount"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per service and borough, with a rolling 7-day sum and prior-year revenue."""
    return revenue.daily_trend(TripTables(spark, data_dir).facts("total_amount"))


def monthly_fare_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact upper fare percentiles per service and month."""
    return revenue.exact_fare_percentiles(TripTables(spark, data_dir).fare_facts())


def fhv_route_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p90 for-hire vehicle (FHV) trip duration per route and month."""
    return travel_times.monthly_route_p90(TripTables(spark, data_dir).fhv_trips())


def fhv_slowest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest FHV destinations per pickup zone and month."""
    return travel_times.slowest_destinations(TripTables(spark, data_dir).fhv_trips())


def fhv_trips_slower_than_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FHV trips whose duration exceeds the p90 for their route and month."""
    return travel_times.trips_slower_than_p90(
        TripTables(spark, data_dir).fhv_trips(), new_scratch_path(spark, "slow-trips")
    )


def borough_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as median and p10 cab speed per borough, weekday and hour."""
    return travel_times.speed_by_hour(
        TripTables(spark, data_dir).facts("dropoff_datetime", doubles=["trip_distance"])
    )


def route_duration_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cab trip duration per route, excluding outliers."""
    return travel_times.clipped_route_durations(
        TripTables(spark, data_dir).facts("dropoff_datetime")
    )


def service_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow, green and FHV market share per borough and month."""
    return traffic.service_shares(TripTables(spark, data_dir).all_trips())


def hourly_zone_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cab pickups, dropoffs and net inflow per zone, weekday and hour."""
    return traffic.zone_flow_by_hour(
        TripTables(spark, data_dir).facts("dropoff_datetime")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return traffic.peak_trips_under_way(
        TripTables(spark, data_dir).facts("dropoff_datetime")
    )


def fhv_base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity and reporting gaps per dispatching base."""
    return traffic.base_activity(TripTables(spark, data_dir).raw(FHV))
