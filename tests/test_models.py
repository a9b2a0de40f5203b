"""Tests for the business rules of the staging, core and serving models on small datasets."""

import math
from decimal import Decimal

import pytest

from fareline.feeds import FHV, GREEN, YELLOW
from fareline.models import core, serving, staging
from fareline.models.tables import TripTables
from fareline.reports.queries import tip_share_by_borough
from fareline.reports.tips import borough_tips
from tests.comparing import collect_sorted
from tests.records import raw, trip

NOON = "2019-11-05 12:00:00"


def facts(spark, zones, *yellow, green=()):
    raw_by_feed = {
        YELLOW: raw(spark, YELLOW, *yellow),
        GREEN: raw(spark, GREEN, *green),
    }
    return core.build_trip_facts(staging.stage_services(raw_by_feed), zones)


def get_second_slowest(spark, zones, seconds_by_destination):
    rows = [
        trip(NOON, FHV, seconds, dolocationid=zone)
        for zone, seconds in seconds_by_destination.items()
    ]
    trips_df = core.build_fhv_trip_dimension(
        staging.stage_fhv_trips(raw(spark, FHV, *rows)), zones
    )
    return collect_sorted(
        serving.nth_slowest_destinations(trips_df), "dropoff_zone", "p90"
    )


def test_staging_deduplicates_on_cast_vendor_and_pickup_time_keeping_max_total(spark):
    rows = [
        trip(NOON, vendorid=None, total_amount=99.0),
        trip(NOON, vendorid=2.0, total_amount=5.0),
        trip(NOON, vendorid=1.5, total_amount=6.0),
        trip(NOON, vendorid=2.0, total_amount=math.nan),
        trip(None, vendorid=math.nan, total_amount=7.0),
        trip(None, vendorid=1e30, total_amount=8.0),
    ]
    staged_df = staging.stage_cab_trips(raw(spark, YELLOW, *rows), YELLOW)
    assert collect_sorted(staged_df, "vendorid", "total_amount") == [(None, 8), (2, 6)]


def test_staging_fills_defaults_for_missing_yellow_fields(spark):
    staged_df = staging.stage_cab_trips(
        raw(spark, YELLOW, trip(NOON, payment_type=None)), YELLOW
    )
    columns = ("trip_type", "ehail_fee", "payment_type", "payment_type_description")
    assert collect_sorted(staged_df, *columns) == [(1, 0, 0, "EMPTY")]


@pytest.mark.parametrize(
    "columns",
    [("tripid",), ("dropoff_locationid",), ("payment_type_description", "extra")],
)
def test_staging_column_subset_matches_full_model_regardless_of_row_order(
    spark, awkward_dir, columns
):
    raw_df = TripTables(spark, awkward_dir).raw(GREEN)
    projected_df = staging.stage_cab_trips(
        raw_df.union(raw_df).repartition(5), GREEN, columns
    )
    assert collect_sorted(projected_df) == collect_sorted(
        staging.stage_cab_trips(raw_df, GREEN), *columns
    )


def test_staging_test_run_returns_100_row_subset(spark, awkward_dir):
    raw_df = TripTables(spark, awkward_dir).raw(YELLOW)
    limited_rows = set(staging.stage_cab_trips(raw_df, YELLOW, test_run=True).collect())
    assert len(limited_rows) == 100
    assert limited_rows < set(staging.stage_cab_trips(raw_df, YELLOW).collect())


def test_facts_require_known_zones_but_tip_reports_keep_all_rows(spark, zones):
    rows = [
        trip(NOON, vendorid=vendor_id, pulocationid=zone)
        for vendor_id, zone in enumerate((5, 7, 264, 999, None))
    ]
    assert collect_sorted(
        facts(spark, zones, *rows), "pickup_borough", "pickup_zone"
    ) == [("unknown", None)]
    tips_df = borough_tips(raw(spark, YELLOW, *rows), zones)
    assert collect_sorted(tips_df, "pickup_borough", "nrows") == [
        (None, 3),
        ("Unknown", 1),
        ("unknown", 1),
    ]


def test_deduplication_runs_per_service_before_zone_filter(spark, zones):
    rows = [trip(NOON), trip(NOON, total_amount=11.0, dolocationid=264)]
    assert collect_sorted(
        facts(spark, zones, *rows, green=[trip(NOON, GREEN)]), "service_type"
    ) == [("Green",)]


def test_quarterly_revenue_computes_yoy_growth(spark, zones):
    totals = {
        "2018-12-31 23:59": 1.0,
        "2019-03-31": 100.0,
        "2019-04-01": 0.0,
        "2020-01-01": 150.0,
        "2020-06-30": 0.1,
    }
    report_df = serving.quarterly_revenue(
        facts(
            spark,
            zones,
            *[trip(pickup, total_amount=total) for pickup, total in totals.items()],
        )
    )
    assert collect_sorted(report_df.drop("service_type")) == [
        (2019, 1, 100, None, None),
        (2019, 2, 0, None, None),
        (2020, 1, 150, 100, 50.0),
        (2020, 2, Decimal("0.1"), 0, None),
    ]


def test_second_slowest_is_empty_on_tie_for_first_and_includes_ties_for_second(
    spark, zones
):
    assert get_second_slowest(spark, zones, {1: 9, 2: 9, 3: 7}) == []
    assert get_second_slowest(spark, zones, {1: 9, 2: 7, 5: 7}) == [
        ("MISSING", 7.0),
        ("NOQUAY", 7.0),
    ]


def test_zones_with_same_name_are_deduplicated_only_when_p90_matches(spark, zones):
    assert get_second_slowest(spark, zones, {3: 9, 4: 9, 2: 7}) == [("NOQUAY", 7.0)]
    assert get_second_slowest(spark, zones, {3: 9, 4: 8, 2: 7}) == [("Twin Mills", 8.0)]


def test_tip_shares_are_sorted_descending_with_nulls_first(spark, zones, tmp_path):
    rows = [
        trip(NOON, pulocationid=1, tip_amount=1.0),
        trip(NOON, pulocationid=3, tip_amount=2.0),
        trip(NOON, pulocationid=5, tip_amount=1.0, fare_amount=0.0),
    ]
    raw(spark, YELLOW, *rows).write.parquet(f"{tmp_path}/yellow_trips.parquet")
    zones.write.parquet(f"{tmp_path}/taxi_zones.parquet")
    assert [
        row.prop_tipped_amount
        for row in tip_share_by_borough(spark, str(tmp_path)).collect()
    ] == [None, 0.2, 0.1]
