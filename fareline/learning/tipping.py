"""Predict the tip probability of card-paid trips with logistic regression.

The saved model is a table of weights by feature and level. Scoring is then a sum of lookups in
generated code, which avoids building a feature vector per trip.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.text import CARD
from fareline.sources.scratch import reliable_checkpoint, create_small_df, stored

# All features are low-cardinality and non-null.
_CATEGORICAL_FEATURES = {
    "borough": "pickup_borough",
    "time_of_day": "string(hour(pickup_datetime) div 3)",
    "rate": "if(ratecodeid BETWEEN 2 AND 6, string(ratecodeid), 'standard')",
}
_NUMERIC_FEATURES = {
    "companions": "double(least(greatest(passenger_count, 1), 7) - 1)",
    "length": "rint(2 * log2(least(greatest(coalesce(double(trip_distance), 2), 0.5), 64) / 2)) / 2",
}
_FEATURES = _CATEGORICAL_FEATURES | _NUMERIC_FEATURES
_WEIGHTS_SCHEMA = "input string, level string, weight double"
# L2 regularization strength, in trips. It stabilizes rare categories and has less effect as the data grows.
_PRIOR_STRENGTH = 40.0


def prepare_tip_features(facts: DataFrame) -> DataFrame:
    """Filter to card-paid trips, as cash tips are not recorded, and add the ``tipped`` label and model features."""
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    card_trips = facts.filter(F.col("payment_type") == CARD)
    return card_trips.selectExpr(
        "*", "coalesce(tip_amount > 0, false) AS tipped", *feature_exprs
    )


def train_tip_model(trips: DataFrame, model_dir: str) -> None:
    """Fit the model to card-paid trips and save it.

    Trips with identical features are aggregated into one weighted example, so the input is scanned once
    and the optimizer iterates over a few thousand rows regardless of the number of trips.
    """
    training_data = reliable_checkpoint(
        trips.groupBy(*_FEATURES).agg(
            F.count("*").alias("trips"), F.expr("avg(double(tipped)) AS label")
        )
    )
    weights = create_small_df(
        trips.sparkSession, _fit_weights(training_data), _WEIGHTS_SCHEMA
    )
    stored(weights.coalesce(1), f"{model_dir}/weights")


def predict_tips(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``tip_probability`` to card-paid trips. Returns no rows if the training set was empty."""
    weights = (
        trips.sparkSession.read.schema(_WEIGHTS_SCHEMA)
        .parquet(f"{model_dir}/weights")
        .collect()
    )
    log_odds = sum(
        (_encode_feature(name, level) * weight for name, level, weight in weights),
        F.lit(0.0),
    )
    return trips.filter(F.lit(bool(weights))).withColumn(
        "tip_probability", 1 / (1 + F.exp(-log_odds))
    )


def _fit_weights(training_data: DataFrame) -> list[tuple]:
    trip_count, *levels_by_feature = training_data.agg(
        F.sum("trips"), *map(F.collect_set, _CATEGORICAL_FEATURES)
    ).first()
    if not trip_count:
        return []
    terms = [(name, None) for name in _NUMERIC_FEATURES]
    terms += [
        (name, level)
        for name, levels in zip(_CATEGORICAL_FEATURES, levels_by_feature, strict=True)
        for level in sorted(levels)
    ]
    features = array_to_vector(
        F.array(*[_encode_feature(name, level) for name, level in terms])
    )
    # With so few terms, Newton's method (IRLS) converges in a few passes, whereas gradient methods take dozens.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trips",
        regParam=_PRIOR_STRENGTH / trip_count,
        tol=1e-3,
    )
    model = regression.fit(training_data.withColumn("features", features))
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    return [
        (*term, weight)
        for term, weight in zip([(None, None), *terms], weights, strict=True)
    ]


def _encode_feature(name: str | None, level: str | None) -> Column:
    """Return the intercept term, a numeric feature, or the one-hot indicator for a categorical level."""
    if name is None:
        return F.lit(1.0)
    return F.col(name) if level is None else (F.col(name) == level).cast("double")
