"""Jobs that read the source tables, train each model on an earlier period, save it, and score a later period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.feeds import LOCATION_COLUMNS
from fareline.functions.numbers import to_amount
from fareline.functions.times import REPORTED_YEARS, Period
from fareline.learning import anomalies, demand, durations, fares, tipping
from fareline.models.tables import TripTables
from fareline.sources.scratch import new_scratch_path
from fareline.sources.warehouse import Warehouse, publish


def fare_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the fare model on 2019 and predict the fare of each valid trip in 2020."""
    tables = TripTables(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "fare-model")
    facts = tables.facts(
        "tripid",
        "dropoff_datetime",
        "ratecodeid",
        doubles=("fare_amount", "trip_distance"),
    )
    trips = fares.prepare_fare_features(facts)
    fares.train_fare_model(trips.filter(Period.years(2019).holds()), model_dir)
    scored = fares.predict_fares(trips.filter(Period.years(2020).holds()), model_dir)
    return scored.select(
        "service_type",
        "tripid",
        to_amount("fare_amount").alias("fare_amount"),
        "predicted_fare",
    )


def tip_propensity_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the tip model on 2019 and predict the tip probability of each card-paid trip in 2020."""
    tables = TripTables(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "tip-model")
    trips = tipping.prepare_tip_features(
        tables.facts(
            "tripid",
            "payment_type",
            "ratecodeid",
            "passenger_count",
            doubles=("tip_amount", "trip_distance"),
        )
    )
    tipping.train_tip_model(trips.filter(Period.years(2019).holds()), model_dir)
    scored = tipping.predict_tips(trips.filter(Period.years(2020).holds()), model_dir)
    return scored.select("service_type", "tripid", "tipped", "tip_probability")


def fhv_duration_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on January to October 2019 and predict the duration of each for-hire trip in November and December."""
    tables = TripTables(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "duration-model")
    trips = durations.prepare_duration_features(tables.fhv_trips())
    durations.train_duration_model(
        trips.filter(Period(date(2019, 1, 1), date(2019, 11, 1)).holds()), model_dir
    )
    scored = durations.predict_durations(
        trips.filter(Period(date(2019, 11, 1), date(2020, 1, 1)).holds()), model_dir
    )
    return scored.select(
        "pickup_datetime", *LOCATION_COLUMNS, "duration_seconds", "predicted_seconds"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish forecast and actual daily cab pickups per zone for December 2020."""
    horizon = Period.month(2020, 12)
    history = Period(REPORTED_YEARS.start, horizon.start)
    forecast = demand.forecast_pickups(
        TripTables(spark, data_dir).facts(), history, horizon
    )
    return publish("zone_demand_forecast", forecast, warehouse)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster zones by hourly pickup profile, and publish the mean profile of each cluster."""
    trips = TripTables(spark, data_dir).all_trips().filter(REPORTED_YEARS.holds())
    clustered = demand.cluster_profiles(demand.build_hourly_profiles(trips))
    publish("zone_cluster_profiles", demand.summarize_clusters(clustered), warehouse)
    return clustered.drop("profile")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every cab trip to detect faulty meters and overcharging."""
    facts = TripTables(spark, data_dir).facts(
        "tripid",
        "vendorid",
        "ratecodeid",
        "dropoff_datetime",
        doubles=("fare_amount", "trip_distance", "tip_amount"),
    )
    return anomalies.score_anomalies(facts, new_scratch_path(spark, "anomalies"))
