"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from fareline.feeds import YELLOW
from fareline.models import serving
from fareline.models.queries import monthly_fare_percentiles
from fareline.models.tables import TripTables
from fareline.sketches import queries, routes, summaries
from tests.comparing import select


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, values, rank_error):
    """Assert that each percentile estimate occurs in ``values`` within ``rank_error`` of its target rank.

    ``estimates`` is keyed by percentile (0-100), and ``rank_error`` is a fraction of the number of values.
    """
    values = np.sort(values)
    for percentile, estimate in estimates.items():
        ranks = (
            np.flatnonzero(np.isclose(values, float(estimate), rtol=1e-13, atol=0)) + 1
        )
        assert (
            np.abs(ranks - percentile * len(values) / 100).min()
            <= rank_error * len(values) + 1
        )


def get_fare_percentiles(row):
    return {97: row.p97, 95: row.p95, 90: row.p90}


def test_monthly_fare_percentiles(spark, data_dir):
    fares_by_month = (
        select("*", "valid_fares", data_dir)
        .groupby(["service_type", "year", "month"])
        .fare_amount
    )
    rows = monthly_fare_percentiles(spark, data_dir).collect()
    assert [row[:3] for row in rows] == sorted(fares_by_month.groups)
    for row in rows:
        assert_within_rank_error(
            get_fare_percentiles(row), fares_by_month.get_group(row[:3]), 0.001
        )


def test_merged_fare_percentiles(spark, data_dir):
    fares_by_period = defaultdict(list)
    for service, year, quarter, _, fare in select(
        "*", "valid_fares", data_dir
    ).to_numpy():
        fares_by_period[service, year, quarter].append(fare)
        fares_by_period[service, year, None].append(fare)
    rows = queries.merged_fare_percentiles(spark, data_dir).collect()
    assert {row[:3]: row.trips for row in rows} == {
        period: len(fares) for period, fares in fares_by_period.items()
    }
    for row in rows:
        assert_within_rank_error(
            get_fare_percentiles(row), fares_by_period[row[:3]], 0.01
        )


def test_route_duration_estimates(spark, data_dir):
    columns = "pickup_locationid AS a, dropoff_locationid AS b, date_diff('s', pickup_datetime, dropoff_datetime) AS x"
    durations = dict(
        list(
            select(columns, "all_trips", data_dir, "WHERE x NOTNULL")
            .groupby(["a", "b"])
            .x
        )
    )
    rows = queries.approx_route_p90(spark, data_dir).collect()
    assert {row[:2]: row.trips for row in rows} == {
        route: len(values) for route, values in durations.items()
    }
    for row in rows:
        assert_within_rank_error(
            {50: row.p50_seconds, 90: row.p90_seconds}, durations[row[:2]], 0.01
        )


def test_distinct_count_estimates(spark, data_dir):
    columns = """
        feed, file_month::VARCHAR, count(*),
        count(DISTINCT vendorid || '-' || pickup_datetime), count(DISTINCT pulocationid || '-' || dolocationid)
    """
    exact_counts = select(
        columns, "converted_cab_rows", data_dir, "GROUP BY feed, ROLLUP (file_month)"
    )
    exact_counts = {
        (feed, str(month)): counts for feed, month, *counts in exact_counts.to_numpy()
    }
    rows = queries.approx_distinct_trips_and_routes(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        row_count, *distinct_counts = exact_counts[row.feed, str(row.file_month)]
        assert row.row_count == row_count
        assert [row.trip_keys, row.routes] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_stratified_sample_is_subset_of_facts_and_weights_sum_to_row_count(
    spark, awkward_dir, warehouse
):
    queries.stratified_dev_sample(spark, awkward_dir, warehouse)
    sample_df = warehouse.read("fact_trips_sample")
    facts_df = TripTables(spark, awkward_dir).whole_facts()
    assert sample_df.select(*facts_df.columns).exceptAll(facts_df).isEmpty()
    assert sample_df.selectExpr("sum(weight)").first()[0] == pytest.approx(
        facts_df.count()
    )


def test_error_bounds_hold_for_groups_much_larger_than_sketch_size(spark):
    num_rows = 400_000
    trips_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "'Yellow' AS service_type",
        "1 AS payment_type",
        "1D AS trip_distance",
        "1 AS pickup_locationid",
        "2 AS dropoff_locationid",
        f"double(id * 7919 % {num_rows} + 1) AS fare_amount",
        "TIMESTAMP_NTZ '2019-01-01' + INTERVAL 1 SECOND * id AS pickup_datetime",
        "pickup_datetime + INTERVAL 1 SECOND * fare_amount AS dropoff_datetime",
    )
    values = np.arange(1, num_rows + 1)
    assert_within_rank_error(
        get_fare_percentiles(serving.fare_percentiles(trips_df).first()), values, 0.001
    )
    sketch_df = summaries.build_fare_sketches(trips_df)
    assert len(sketch_df.first().fares) < 100_000
    assert_within_rank_error(
        get_fare_percentiles(summaries.estimate_fare_percentiles(sketch_df).first()),
        values,
        0.01,
    )
    route = routes.estimate_route_durations(trips_df).first()
    assert_within_rank_error(
        {50: route.p50_seconds, 90: route.p90_seconds}, values, 0.01
    )

    duplicated_df = trips_df.selectExpr(
        "1D AS vendorid",
        f"pickup_datetime AS {YELLOW.pickup}",
        "1 AS pulocationid",
        "bigint(NULL) AS dolocationid",
        "explode(array(DATE '2019-01-01', DATE '2019-02-01')) AS file_month",
    )
    file_sketch_df = summaries.distinct_summaries(duplicated_df, YELLOW).selectExpr(
        "'yellow' AS feed", "*"
    )
    total = (
        summaries.estimate_distinct_counts(file_sketch_df)
        .filter("file_month IS NULL")
        .first()
    )
    assert (total.row_count, total.routes) == (2 * num_rows, 0)
    assert math.isclose(total.trip_keys, num_rows, rel_tol=0.05)
