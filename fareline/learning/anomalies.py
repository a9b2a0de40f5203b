"""Multivariate anomaly detection on trip fare, distance, duration and tip.

The four log-transformed features are modeled as one Gaussian per service and tariff. A trip's
score is its Mahalanobis distance from that distribution: a high fare is normal for a long trip
but anomalous for a short one. Each Gaussian is refitted with outliers excluded, so that faulty
meter readings cannot mask themselves by inflating the covariance.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import duration_seconds
from fareline.sources.scratch import create_small_df, stored

# Treat a zero tip as missing, since not tipping is normal and cash tips are never recorded.
_FEATURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "duration_seconds / 60",
    "tip": "nullif(tip_amount, 0)",
}
_SEGMENT_COLUMNS = ["service_type", "flat_fare"]
_TRIP_KEY_COLUMNS = ["service_type", "tripid", "vendorid", "pickup_datetime"]
_OUTPUT_COLUMNS = [
    *_TRIP_KEY_COLUMNS,
    "fare_amount",
    "trip_distance",
    "duration_seconds",
    "tip_amount",
]
_GAUSSIAN_SCHEMA = "service_type string, flat_fare boolean, present int, centre array<double>, precision array<array<double>>"

_NUM_REFITS = 2
# With fewer samples, no trip can be far enough from the sample mean to count as an outlier.
_MIN_SAMPLES = 30
# With four features, one normal trip in 10,000 exceeds this distance.
_OUTLIER_DISTANCE_THRESHOLD = 4.85
# Keeps differences of a few percent from being flagged, even for a constant feature such as a flat fare.
_MIN_STDDEV = 0.05


def score_anomalies(facts: DataFrame, work_dir: str) -> DataFrame:
    """Return each trip with an ``anomaly_score``, in standard deviations, and a ``main_factor`` such as ``fare_high``.

    The main factor is the feature that deviates most from what the other three predict. A trip is scored
    on its non-null features, and scores 0 if it has none. The result is backed by a table in ``work_dir``.
    """
    log_features = [
        f"signum({expression}) * log1p(abs(double({expression}))) AS {name}"
        for name, expression in _FEATURES.items()
    ]
    present_mask = " + ".join(
        f"if({name} IS NULL, 0, {1 << i})" for i, name in enumerate(_FEATURES)
    )
    trips = stored(
        facts.withColumn("duration_seconds", duration_seconds())
        .selectExpr(*_OUTPUT_COLUMNS, "ratecodeid <=> 2 AS flat_fare", *log_features)
        .withColumn("present", F.expr(present_mask)),
        f"{work_dir}/measures",
    )
    scored = trips.withColumn("anomaly_score", F.lit(0.0))
    for _ in range(1 + _NUM_REFITS):
        scored = _with_mahalanobis_scores(trips, _fit_gaussians(scored))
    return scored.select(*_OUTPUT_COLUMNS, "anomaly_score", "main_factor")


def _fit_gaussians(scored: DataFrame) -> DataFrame:
    """Estimate the mean and precision matrix per segment and set of non-null features (at most 64 rows)."""
    num_features = len(_FEATURES)
    terms = ["1D", *(f"coalesce({name}, 0)" for name in _FEATURES)]
    moments_sql = ", ".join(
        f"sum(if(anomaly_score <= {_OUTLIER_DISTANCE_THRESHOLD}, {left} * {right}, 0))"
        for left, right in product(terms, repeat=2)
    )
    moment_rows = (
        scored.groupBy(*_SEGMENT_COLUMNS, "present")
        .agg(F.expr(f"array({moments_sql})"))
        .collect()
    )
    moments = {
        (tuple(segment), present_mask): np.reshape(sums, (num_features + 1, -1))
        for *segment, present_mask, sums in moment_rows
    }

    gaussians = []
    for segment, present_mask in moments:
        feature_mask, totals = _select_features_and_moments(
            moments, segment, present_mask
        )
        if not (num_samples := totals[0, 0]):
            continue
        mean = totals[0, 1:] / num_samples
        covariance = totals[1:, 1:] / num_samples - np.outer(mean, mean)
        covariance += np.eye(num_features) * (_MIN_STDDEV**2 + 1 / num_samples)
        submatrix_index = np.ix_(
            *[[i for i in range(num_features) if feature_mask >> i & 1]] * 2
        )
        precision = np.zeros((num_features, num_features))
        precision[submatrix_index] = np.linalg.inv(covariance[submatrix_index])
        gaussians.append((*segment, present_mask, mean.tolist(), precision.tolist()))
    return create_small_df(scored.sparkSession, gaussians, _GAUSSIAN_SCHEMA)


def _select_features_and_moments(
    moments: dict[tuple, np.ndarray], segment: tuple, present_mask: int
) -> tuple[int, np.ndarray]:
    """Return a bitmask of the features to score on, and the summed moments of the trips that have those features.

    Picks the largest subset of present features with enough samples in the segment, falling back to all segments.
    """

    def sum_moments(mask: int, pooled: bool) -> np.ndarray:
        matching_keys = (
            key
            for key in moments
            if key[1] & mask == mask and (pooled or key[0] == segment)
        )
        return sum(moments[key] for key in matching_keys)

    submasks = sorted(
        (mask for mask in range(1, present_mask) if mask & present_mask == mask),
        key=int.bit_count,
        reverse=True,
    )
    candidates = [
        (mask, sum_moments(mask, pooled))
        for pooled in (False, True)
        for mask in (present_mask, *submasks)
    ]
    return max(candidates, key=lambda candidate: min(candidate[1][0, 0], _MIN_SAMPLES))


def _with_mahalanobis_scores(trips: DataFrame, gaussians: DataFrame) -> DataFrame:
    """Add the score and main factor. The squared distance is ``offset @ pull``, where ``pull = precision @ offset``."""
    indexed_features = list(enumerate(_FEATURES))
    offsets = {
        f"{name}_offset": F.expr(f"coalesce({name} - centre[{i}], 0)")
        for i, name in indexed_features
    }
    weighted_offsets = {
        f"{name}_pull": F.expr(
            " + ".join(
                f"precision[{i}][{j}] * {other}_offset" for j, other in indexed_features
            )
        )
        for i, name in indexed_features
    }
    squared_distance = " + ".join(f"{name}_offset * {name}_pull" for name in _FEATURES)
    conditional_z_scores = {
        f"{name}_surprise": F.expr(
            f"try_divide(abs({name}_pull), sqrt(precision[{i}][{i}]))"
        )
        for i, name in indexed_features
    }
    factor_cases = " ".join(
        f"WHEN {name}_surprise THEN if({name}_pull > 0, '{name}_high', '{name}_low')"
        for name in _FEATURES
    )
    return (
        trips.join(gaussians, [*_SEGMENT_COLUMNS, "present"], "left")
        .withColumns(offsets)
        .withColumns(weighted_offsets)
        .withColumns(conditional_z_scores)
        .withColumn("anomaly_score", F.expr(f"sqrt(greatest({squared_distance}, 0))"))
        .withColumn("top_surprise", F.greatest(*conditional_z_scores))
        .withColumn(
            "main_factor",
            F.expr(f"CASE top_surprise WHEN 0 THEN NULL {factor_cases} END"),
        )
    )
