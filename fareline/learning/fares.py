"""Predict trip fares with a linear regression on distance and duration for each rate code.

Least squares needs only sums of products, which Spark aggregates in one pass. The saved model is a
human-readable tariff table: a base fare, a price per mile and a price per minute for each rate code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import duration_seconds
from fareline.sources.scratch import scratch_folder, create_small_df, stored

# Standard, JFK flat fare, Newark, out of town and negotiated fare. Other codes are treated as standard.
_RATE_CODES = (1, 2, 3, 4, 5)
_TARIFF_SCHEMA = (
    "rate int, base_fare double, per_mile double, per_minute double, usual_miss double"
)
_REGRESSION_VARIABLES = ("1D", "miles", "minutes", "fare")
# Weight, in trips, of the prior pooled across all rate codes. It regularizes the fit for rare codes.
_POOLED_WEIGHT = 5


def prepare_fare_features(facts: DataFrame) -> DataFrame:
    """Filter to trips with a positive fare, up to 100 miles and three hours long, and add the model features."""
    return facts.filter(
        "fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100"
        " AND dropoff_datetime > pickup_datetime AND dropoff_datetime - pickup_datetime <= INTERVAL 3 HOURS"
    ).withColumns(
        {
            "miles": F.expr("double(trip_distance)"),
            "minutes": duration_seconds() / 60,
            "rate": F.expr(f"int(if(ratecodeid IN {_RATE_CODES}, ratecodeid, 1))"),
        }
    )


def train_fare_model(trips: DataFrame, model_dir: str) -> None:
    """Fit the tariffs to the output of ``prepare_fare_features`` and save them.

    Least squares is sensitive to outliers, so the model is refitted without the trips whose
    residual exceeds three times the root mean square error of the initial fit.
    """
    with scratch_folder(trips.sparkSession, "fare-training") as scratch_dir:
        training_data = stored(
            trips.selectExpr("rate", "miles", "minutes", "double(fare_amount) AS fare"),
            scratch_dir,
        )
        initial_predictions = _with_predicted_fare(
            training_data, _fit_tariffs(training_data)
        )
        inliers = initial_predictions.filter(
            "abs(fare - predicted_fare) <= 3 * usual_miss + 0.01"
        )
        stored(_fit_tariffs(inliers).coalesce(1), f"{model_dir}/tariffs")


def predict_fares(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_fare`` to prepared trips using the saved model. Returns no rows if the training set was empty."""
    tariffs = trips.sparkSession.read.schema(_TARIFF_SCHEMA).parquet(
        f"{model_dir}/tariffs"
    )
    return _with_predicted_fare(trips, tariffs).select(*trips.columns, "predicted_fare")


def _with_predicted_fare(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    fare = F.expr("base_fare + per_mile * miles + per_minute * minutes")
    return trips.join(tariffs, "rate").withColumn("predicted_fare", fare)


def _fit_tariffs(training_data: DataFrame) -> DataFrame:
    num_variables = len(_REGRESSION_VARIABLES)
    moments_sql = ", ".join(
        f"sum({left} * {right})"
        for left in _REGRESSION_VARIABLES
        for right in _REGRESSION_VARIABLES
    )
    sums_by_rate = training_data.groupBy("rate").agg(F.expr(f"array({moments_sql})"))
    moments_by_rate = {
        rate: np.reshape(sums, (num_variables, num_variables))
        for rate, sums in sums_by_rate.collect()
    }
    pooled_moments = sum(moments_by_rate.values())

    def fit_tariff(rate: int) -> tuple:
        moments = (
            moments_by_rate.get(rate, 0)
            + pooled_moments / pooled_moments[0, 0] * _POOLED_WEIGHT
        )
        coefficients = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=None)[
            0
        ]
        mse = max(moments[-1, -1] - coefficients @ moments[:-1, -1], 0) / moments[0, 0]
        return rate, *coefficients.tolist(), float(np.sqrt(mse))

    return create_small_df(
        training_data.sparkSession,
        map(fit_tariff, _RATE_CODES if moments_by_rate else ()),
        _TARIFF_SCHEMA,
    )
