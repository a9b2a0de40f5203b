"""Predict for-hire trip duration from features known at pickup.

The model is two small log-scale tables: median durations per route, borough pair and city, and an
adjustment for each weekday and weekend hour. Medians make it robust to outliers such as meters left running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.feeds import LOCATION_COLUMNS
from fareline.reports.travel_times import with_trip_duration
from fareline.sources.scratch import stored

_ROUTE_COLUMNS = list(LOCATION_COLUMNS)
_BOROUGH_COLUMNS = ["pickup_borough", "dropoff_borough"]
_ROUTE_LEVEL = 0b0000
_BOROUGH_LEVEL = 0b0011
_CITY_LEVEL = 0b1111

# Prior weights, in trips, that shrink a route towards its borough pair and an hour towards the all-day baseline.
_BOROUGH_WEIGHT = 0.25
_ALL_DAY_WEIGHT = 20
# A trip only informs the hourly adjustment if its route has enough trips for a reliable median.
_MIN_ROUTE_TRIPS = 5


def prepare_duration_features(fhv_trips: DataFrame) -> DataFrame:
    """Return for-hire trips lasting one second to three hours, with ``duration_seconds`` and an hourly ``slot``."""
    slot = F.expr("hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)")
    return (
        with_trip_duration(fhv_trips)
        .filter("duration_seconds BETWEEN 1 AND 10800")
        .withColumn("slot", slot)
    )


def train_duration_model(trips: DataFrame, model_dir: str) -> None:
    """Compute median durations and hourly adjustments from trips and save them."""
    training_data = trips.withColumn("log_seconds", F.log("duration_seconds"))
    medians = stored(
        training_data.groupingSets(
            [_BOROUGH_COLUMNS + _ROUTE_COLUMNS, _BOROUGH_COLUMNS, []],
            *_BOROUGH_COLUMNS,
            *_ROUTE_COLUMNS,
        ).agg(
            F.grouping_id().alias("level"),
            _approx_median(F.col("log_seconds")).alias("typical"),
            F.count("*").alias("trips"),
        ),
        f"{model_dir}/typical",
    )
    frequent_routes = medians.filter(
        f"level = {_ROUTE_LEVEL} AND trips >= {_MIN_ROUTE_TRIPS}"
    ).select(*_ROUTE_COLUMNS, "typical")
    shrinkage_factor = F.count("*") / (F.count("*") + _ALL_DAY_WEIGHT)
    adjustment = (
        _approx_median(F.col("log_seconds") - F.col("typical")) * shrinkage_factor
    )
    stored(
        training_data.join(frequent_routes, _ROUTE_COLUMNS)
        .groupBy("slot")
        .agg(adjustment.alias("pace")),
        f"{model_dir}/pace",
    )


def predict_durations(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_seconds`` using the saved model. Returns no rows if the training set was empty.

    An unseen route falls back to the median of its borough pair, then to the citywide median.
    """
    medians, adjustments = (
        trips.sparkSession.read.parquet(f"{model_dir}/{table}")
        for table in ("typical", "pace")
    )

    def select_level(level: int, *columns: str) -> DataFrame:
        return medians.filter(F.col("level") == level).selectExpr(*columns)

    city_time = select_level(_CITY_LEVEL, "max(typical)").scalar()
    prior = F.coalesce("borough_time", city_time)
    route_time = (F.col("route_time") * F.col("trips") + prior * _BOROUGH_WEIGHT) / (
        F.col("trips") + _BOROUGH_WEIGHT
    )
    return (
        trips.filter(city_time.isNotNull())
        .join(
            select_level(_BOROUGH_LEVEL, *_BOROUGH_COLUMNS, "typical AS borough_time"),
            _BOROUGH_COLUMNS,
            "left",
        )
        .join(
            select_level(
                _ROUTE_LEVEL, *_ROUTE_COLUMNS, "typical AS route_time", "trips"
            ),
            _ROUTE_COLUMNS,
            "left",
        )
        .join(adjustments, "slot", "left")
        .select(
            *trips.columns,
            F.exp(F.coalesce(route_time, prior) + F.zeroifnull("pace")).alias(
                "predicted_seconds"
            ),
        )
    )


def _approx_median(column: Column) -> Column:
    return F.percentile_approx(column, 0.5, 1000)
