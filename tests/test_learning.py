"""Tests that evaluate the ML models against simple baselines on holdout periods."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from fareline.functions.times import Period
from fareline.learning import anomalies, demand, queries, tipping
from fareline.sources.scratch import create_small_df
from tests.comparing import collect_sorted, run_concurrently, select

PRICED_TRIPS_FILTER = """
    WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
        AND dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 3 HOURS
"""
# Each model's output column and its valid range.
PREDICTIONS = {
    "fare_model": ("predicted_fare", -np.inf, np.inf),
    "tip_propensity_model": ("tip_probability", 0, 1),
    "fhv_duration_model": ("predicted_seconds", 1e-9, np.inf),
    "zone_demand_forecast": ("forecast_trips", 0, np.inf),
    "zone_demand_clusters": ("cluster_id", 0, 3),
    "trip_anomaly_scores": ("anomaly_score", 0, np.inf),
}


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    def get_predictions(name):
        return (
            getattr(queries, name)(spark, awkward_dir)
            .select(PREDICTIONS[name][0])
            .toPandas()
            .squeeze("columns")
        )

    return run_concurrently(get_predictions, PREDICTIONS)


def with_scores(holdout, predictions_df):
    scored = predictions_df.toPandas()
    assert len(scored) == len(holdout) > 1000
    return holdout.merge(
        scored, on=["service_type", "tripid"], how="left", validate="one_to_one"
    )


def within_cluster_sse(profiles, labels):
    return (
        ((profiles - profiles.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_edge_case_predictions_are_finite_and_in_range(awkward_results, name):
    values = awkward_results[name].result()
    assert (
        len(values)
        and np.isfinite(values).all()
        and values.between(*PREDICTIONS[name][1:]).all()
    )


def test_fare_model_beats_linear_regression_baseline(spark, sample_dir):
    columns = "service_type, tripid, year, fare_amount AS fare, 1 AS one, trip_distance, duration_seconds"
    trips = select(columns, "reported_facts", sample_dir, PRICED_TRIPS_FILTER)
    features = ["one", "trip_distance", "duration_seconds"]
    training = trips[trips.year == 2019]
    scored = with_scores(
        trips[trips.year == 2020], queries.fare_model(spark, sample_dir)
    )
    baseline = scored[features] @ np.linalg.lstsq(training[features], training.fare)[0]
    assert (scored.predicted_fare - scored.fare).abs().mean(skipna=False) < (
        baseline - scored.fare
    ).abs().mean()


def test_tip_model_beats_borough_rate_baseline(spark, sample_dir):
    columns = "service_type, tripid, year, pickup_borough, coalesce(tip_amount > 0, false)::INT AS outcome"
    trips = select(columns, "reported_facts", sample_dir, "WHERE payment_type = 1")
    scored = with_scores(
        trips[trips.year == 2020], queries.tip_propensity_model(spark, sample_dir)
    )
    training = trips[trips.year == 2019]
    rates = scored.pickup_borough.map(
        training.groupby("pickup_borough").outcome.mean()
    ).fillna(training.outcome.mean())
    assert (scored.tipped == scored.outcome).all()
    assert ((scored.tip_probability - scored.outcome) ** 2).mean() < (
        (rates - scored.outcome) ** 2
    ).mean()


def test_single_class_tip_model_handles_unseen_categories_and_nulls(spark, tmp_path):
    schema = """
        pickup_borough string, pickup_datetime timestamp_ntz, payment_type bigint,
        ratecodeid bigint, passenger_count bigint, trip_distance double, tip_amount double
    """
    train_df = create_small_df(
        spark, [("North", datetime(2019, 1, 1), 1, 1, 1, 2.0, 3.0)] * 20, schema
    )
    test_df = create_small_df(
        spark, [("South", datetime(2020, 1, 1, 12), 1, None, None, None, None)], schema
    )
    tipping.train_tip_model(tipping.prepare_tip_features(train_df), str(tmp_path))
    assert (
        0.9
        < tipping.predict_tips(tipping.prepare_tip_features(test_df), str(tmp_path))
        .first()
        .tip_probability
        <= 1
    )


def test_duration_model_beats_route_median_baseline(spark, sample_dir):
    route_keys = ["pulocationid", "dolocationid"]
    trips = select(
        "*",
        "fhv_durations",
        sample_dir,
        "WHERE duration_seconds BETWEEN 1 AND 10800 AND year = 2019",
    )
    training = trips[trips.month <= 10]
    scored = queries.fhv_duration_model(spark, sample_dir).toPandas()
    assert sorted(scored.duration_seconds) == sorted(
        trips[trips.month > 10].duration_seconds
    )
    medians = scored.join(
        training.groupby(route_keys).duration_seconds.median().rename("usual"),
        on=route_keys,
    ).usual
    baseline_errors = (
        medians.fillna(training.duration_seconds.median()) - scored.duration_seconds
    ).abs()
    assert (scored.predicted_seconds - scored.duration_seconds).abs().mean(
        skipna=False
    ) < baseline_errors.mean()


def test_forecast_beats_four_week_weekday_mean_baseline(spark, sample_dir):
    pickups = select(
        "pickup_locationid AS zone, pickup_datetime::DATE AS day",
        "reported_facts",
        sample_dir,
    )
    counts = pd.crosstab(pickups.zone, pickups.day).reindex(
        columns=pd.date_range("2019", "2020-12-31"), fill_value=0
    )
    counts = counts[counts.iloc[:, :-31].any(axis=1)].to_numpy()
    weekday_means = np.tile(counts[:, -59:-31].reshape(-1, 4, 7).mean(axis=1), 5)[
        :, :31
    ]
    result = (
        queries.zone_demand_forecast(spark, sample_dir)
        .orderBy("locationid", "pickup_date")
        .toPandas()
    )
    assert result.actual_trips.tolist() == counts[:, -31:].ravel().tolist()
    assert ((result.forecast_trips - result.actual_trips) ** 2).mean() < (
        (weekday_means - counts[:, -31:]) ** 2
    ).mean()


def test_forecast_repeats_weekly_pattern_without_data_leakage(spark):
    mondays = [
        (1, datetime(2020, 11, 30) - timedelta(weeks=weeks)) for weeks in range(8)
    ] * 3
    december = [(zone, datetime(2020, 12, 1)) for zone in (1, 2)] * 50
    facts_df = create_small_df(
        spark,
        mondays + december,
        "pickup_locationid bigint, pickup_datetime timestamp_ntz",
    )
    horizon = Period(date(2020, 12, 1), date(2020, 12, 8))
    forecast = collect_sorted(
        demand.forecast_pickups(
            facts_df, Period(date(2020, 1, 1), horizon.start), horizon
        )
    )
    assert [row[2] for row in forecast] == [50, 0, 0, 0, 0, 0, 0]
    assert [row[3] for row in forecast] == pytest.approx([0, 0, 0, 0, 0, 0, 3])


def test_cluster_sse_is_close_to_best_kmeans_restart(spark, sample_dir, warehouse):
    columns = "pickup_locationid AS zone, hour(pickup_datetime) AS hour"
    pickups = select(
        columns, "all_trips", sample_dir, "WHERE year(pickup_datetime) IN (2019, 2020)"
    )
    counts = pd.crosstab(pickups.zone, pickups.hour).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        queries.zone_demand_clusters(spark, sample_dir, warehouse)
        .orderBy("locationid")
        .toPandas()
    )
    assert result.locationid.tolist() == counts.index.tolist()
    assert result.pickups.tolist() == counts.sum(axis=1).tolist()
    assert result.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    assert result.cluster_id.unique().tolist() == [0, 1, 2, 3]

    def compute_kmeans_sse(seed):
        points = profiles.to_numpy()
        centroids = profiles.sample(4, random_state=seed).to_numpy()
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return within_cluster_sse(profiles, labels)

    labels = result.cluster_id.to_numpy()
    assert within_cluster_sse(profiles, labels) <= min(
        map(compute_kmeans_sse, range(50))
    ) + 0.05 * within_cluster_sse(profiles, labels * 0)
    stored_profiles = [
        profile
        for _, profile in collect_sorted(
            warehouse.read("zone_cluster_profiles"), "cluster_id", "profile"
        )
    ]
    assert np.allclose(stored_profiles, profiles.groupby(labels).mean())


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [(9, [0.0, 1.0]), (4, [1.0, 0.0]), (2, [0.0, 1.0])]
    clustered_df = demand.cluster_profiles(
        create_small_df(spark, rows, "locationid bigint, profile array<double>")
    )
    assert collect_sorted(clustered_df, "locationid", "cluster_id") == [
        (2, 0),
        (4, 1),
        (9, 0),
    ]


def test_injected_anomalies_score_highest_and_report_main_factor(spark, tmp_path):
    rng, start = Random(8), datetime(2019, 1, 1)

    def make_trip(trip_id, miles, fare_factor=1.0, duration_factor=1.0, tip_factor=1.0):
        base_fare = (3 + 2.5 * miles) * rng.lognormvariate(0, 0.05)
        end = start + timedelta(
            minutes=duration_factor * 5 * miles * rng.lognormvariate(0, 0.2)
        )
        return (
            "Yellow",
            trip_id,
            1,
            1,
            start,
            end,
            miles,
            base_fare * fare_factor,
            base_fare * tip_factor * rng.uniform(0.15, 0.25),
        )

    rows = [
        make_trip("ordinary", rng.lognormvariate(1, 0.7), tip_factor=rng.choice((0, 1)))
        for _ in range(2000)
    ]
    rows += [
        make_trip("fare_high", 2.0, fare_factor=4),
        make_trip("duration_high", 2.0, duration_factor=90),
        make_trip("tip_high", 2.0, tip_factor=30),
    ]
    rows += [make_trip("ordinary", 18.0), ("Yellow", "blank", *[None] * 7)]
    schema = """
        service_type string, tripid string, vendorid bigint, ratecodeid bigint, pickup_datetime timestamp_ntz,
        dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, tip_amount double
    """
    scored_df = anomalies.score_anomalies(
        create_small_df(spark, rows, schema), str(tmp_path)
    )
    ranked = collect_sorted(scored_df, "anomaly_score", "tripid", "main_factor")
    assert len(ranked) == len(rows)
    assert all(trip_id == factor for _, trip_id, factor in ranked[-3:])
    assert ranked[0] == (0.0, "blank", None)


def test_overcharges_score_highest_in_zero_tip_and_small_segments(spark, tmp_path):
    trips_df = spark.range(202).selectExpr(
        "if(id = 201, 'Green', 'Yellow') AS service_type",
        "string(id) AS tripid",
        "1 AS vendorid",
        "1 AS ratecodeid",
        "TIMESTAMP_NTZ '2019-01-01' AS pickup_datetime",
        "pickup_datetime + INTERVAL 5 MINUTES * (1 + id % 9) AS dropoff_datetime",
        "if(id < 200, 1D + id % 9, 0.1) AS trip_distance",
        "if(id < 200, 3 + 2.5 * trip_distance, 5000) AS fare_amount",
        "0D AS tip_amount",
    )
    ranked = collect_sorted(
        anomalies.score_anomalies(trips_df, str(tmp_path)), "anomaly_score", "tripid"
    )
    assert {trip_id for _, trip_id in ranked[-2:]} == {"200", "201"} and ranked[-2][
        0
    ] > 5 * ranked[-3][0]
