"""Standalone model builds from a directory of source tables. Materialized models are written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.feeds import FEEDS, FHV, GREEN, YELLOW, Feed
from fareline.models import core, serving, staging
from fareline.models.tables import TripTables
from fareline.operators.combine import union_all
from fareline.sources.warehouse import Warehouse, publish


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed green trips, deduplicated by vendor and pickup time."""
    return staging.stage_cab_trips(TripTables(spark, data_dir).raw(GREEN), GREEN)


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed yellow trips, deduplicated by vendor and pickup time."""
    return staging.stage_cab_trips(TripTables(spark, data_dir).raw(YELLOW), YELLOW)


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return for-hire trips with a non-null dispatching base."""
    return staging.stage_fhv_trips(TripTables(spark, data_dir).raw(FHV))


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging model's row count for a full run and a test run."""
    tables = TripTables(spark, data_dir)

    def count_rows(feed: Feed) -> DataFrame:
        raw_df = tables.raw(feed)
        if feed is FHV:
            full_df = test_df = staging.stage_fhv_trips(raw_df)
        else:
            full_df, test_df = (
                staging.stage_cab_trips(
                    raw_df, feed, staging.TRIP_KEY, test_run=is_test
                )
                for is_test in (False, True)
            )
        test_rows = test_df.agg(F.count("*")).scalar()
        return full_df.agg(F.count("*").alias("full_rows")).select(
            F.lit(f"stg_{feed.table}").alias("model"),
            "full_rows",
            test_rows.alias("test_rows"),
        )

    return union_all(map(count_rows, FEEDS))


def dim_zones(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the zone dimension."""
    return publish(
        "dim_zones", core.zone_dimension(TripTables(spark, data_dir).zones), warehouse
    )


def fact_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize green and yellow trips between known zones, partitioned by pickup month."""
    facts = core.partition_by_pickup_month(TripTables(spark, data_dir).whole_facts())
    return publish("fact_trips", facts, warehouse, [core.PICKUP_MONTH]).drop(
        core.PICKUP_MONTH
    )


def dim_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return for-hire trips between known zones, with zone names and calendar fields."""
    return TripTables(spark, data_dir).fhv_trips()


def quarterly_revenue_yoy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize quarterly cab revenue and its year-over-year growth."""
    report = serving.quarterly_revenue(
        TripTables(spark, data_dir).facts("total_amount")
    )
    return publish("quarterly_revenue_yoy", report, warehouse).orderBy(
        "service_type", "year", "quarter"
    )


def monthly_fare_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize approximate upper fare percentiles per service and month."""
    report = serving.fare_percentiles(TripTables(spark, data_dir).fare_facts())
    return publish("monthly_fare_percentiles", report, warehouse).orderBy(
        "service_type", "year", "month"
    )


def fhv_second_slowest_destination(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the second slowest for-hire destinations for the default pickup zones in November 2019."""
    report = serving.nth_slowest_destinations(TripTables(spark, data_dir).fhv_trips())
    return publish("fhv_second_slowest_destination", report, warehouse).orderBy(
        "pickup_zone"
    )
