"""Forecast daily pickups per zone and cluster zones by their hourly demand profile."""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.functions.times import Period
from fareline.sources.scratch import reliable_checkpoint

_LEVEL_WEEKS = 4
_PATTERN_HALF_LIFE_WEEKS = 12
# Weight, in trips, of the citywide weekly pattern used as a prior for each zone.
_CITY_PATTERN_WEIGHT = 500
_KMEANS_NUM_INITS = 4
_HOURS = range(24)


def forecast_pickups(facts: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return forecast and actual pickups for each day of ``horizon``, for every zone with a pickup in ``history``.

    A zone's average weekly volume over the last four weeks is split by day-of-week seasonality, estimated from
    the full history with exponential decay. Low-volume zones are shrunk towards the citywide pattern.
    """
    daily_counts = reliable_checkpoint(
        facts.filter(history.holds() | horizon.holds())
        .groupBy(
            F.col("pickup_locationid").alias("locationid"),
            F.to_date("pickup_datetime").alias("pickup_date"),
        )
        .agg(F.count("*").alias("trips"))
    )
    weighted_history = (
        daily_counts.filter(history.holds("pickup_date"))
        .withColumn(
            "weeks_ago",
            F.floor((F.datediff(F.lit(history.end), "pickup_date") - 1) / 7),
        )
        .withColumn(
            "evidence",
            F.col("trips") * F.pow(0.5, F.col("weeks_ago") / _PATTERN_HALF_LIFE_WEEKS),
        )
    )
    by_weekday = F.array(
        *[
            F.expr(f"sum(if(weekday(pickup_date) = {day}, evidence, 0))")
            for day in range(7)
        ]
    )
    city_stats = weighted_history.agg(
        F.struct(by_weekday.alias("by_weekday"), F.sum("evidence").alias("evidence"))
    ).scalar()
    zone_stats = weighted_history.groupBy("locationid").agg(
        F.expr(
            f"sum(if(weeks_ago < {_LEVEL_WEEKS}, trips, 0)) / {_LEVEL_WEEKS} AS weekly_trips"
        ),
        by_weekday.alias("by_weekday"),
        F.sum("evidence").alias("evidence"),
    )
    weekday = F.weekday("pickup_date")
    city_prior = (
        F.col("city.by_weekday")[weekday]
        / F.col("city.evidence")
        * _CITY_PATTERN_WEIGHT
    )
    weekday_share = (F.col("by_weekday")[weekday] + city_prior) / (
        F.col("evidence") + _CITY_PATTERN_WEIGHT
    )
    return (
        zone_stats.withColumn("city", city_stats)
        .withColumn("pickup_date", F.explode(horizon.days()))
        .join(daily_counts, ["locationid", "pickup_date"], "left")
        .select(
            "locationid",
            "pickup_date",
            F.zeroifnull("trips").alias("actual_trips"),
            (F.col("weekly_trips") * weekday_share).alias("forecast_trips"),
        )
    )


def build_hourly_profiles(trips: DataFrame, min_pickups: int = 20) -> DataFrame:
    """Return the pickup count, peak hour (earliest on ties) and hourly shares of each zone with enough pickups."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        trips.selectExpr(
            "pickup_locationid AS locationid", "hour(pickup_datetime) AS hour"
        )
        .groupBy("locationid")
        .agg(
            F.count("*").alias("pickups"),
            F.expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .filter(F.col("pickups") >= min_pickups)
        .selectExpr(
            "locationid",
            "pickups",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, trips -> trips / pickups) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered from 0 in order of each cluster's smallest location id.

    If there are at most ``num_clusters`` distinct profiles, each one becomes its own cluster.
    """
    points = reliable_checkpoint(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if points.select("profile").distinct().count() <= num_clusters:
        labelled = points.withColumn("label", F.col("profile"))
    else:
        labelled = _fit_best_kmeans(points, num_clusters).transform(points)
    # The unpartitioned window is cheap because there is only one row per cluster.
    cluster_ids = (
        labelled.groupBy("label")
        .agg(F.min("locationid").alias("first_zone"))
        .select(
            "label",
            (F.row_number().over(Window.orderBy("first_zone")) - 1).alias("cluster_id"),
        )
    )
    return labelled.join(cluster_ids, "label").select(*profiles.columns, "cluster_id")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the zone count and mean profile of each cluster."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("zones"), F.expr(f"array({means_sql}) AS profile")
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model of several runs, as one run can hit a poor local optimum or leave a cluster empty."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed // _KMEANS_NUM_INITS,
            predictionCol="label",
        ).fit(points)

    for first_seed in count(step=_KMEANS_NUM_INITS):
        models = run_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + _KMEANS_NUM_INITS)
        )
        for model in sorted(
            models, key=lambda candidate: candidate.summary.trainingCost
        ):
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return model
