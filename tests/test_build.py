"""Test model builds and table management in a warehouse namespace."""

from datetime import date
from pathlib import Path

import pytest

from fareline.errors import SPARK_ERRORS
from fareline.feeds import FEEDS, FHV, GREEN, YELLOW
from fareline.functions.times import Period
from fareline.models.queries import fact_trips
from fareline.models.serving import quarterly_revenue
from fareline.plans.build import (
    BuildFailed,
    build_models,
    define_views,
    run_revenue_pipeline,
)
from fareline.plans.layouts import create_external_and_managed_tables
from fareline.reports.queries import payment_type_mix
from fareline.sources.versions import VersionedTable
from fareline.sources.warehouse import Warehouse
from fareline.statements import statement
from tests.comparing import assert_matches_sql, get_parquet_mtimes, collect_sorted
from tests.faults import failing_once
from tests.records import month, raw, trip


def register_source_tables(warehouse, data_dir, feeds=FEEDS):
    for name in (*(feed.table for feed in feeds), "taxi_zones"):
        warehouse.replace_external_table(name, f"{data_dir}/{name}.parquet")


def test_builds_selected_model_with_or_without_upstream_dependencies(
    warehouse, awkward_dir
):
    register_source_tables(warehouse, awkward_dir)
    models = build_models(warehouse, ["fact_trips"], test_run=True)
    assert models.keys() == {
        "stg_green_trips",
        "stg_yellow_trips",
        "dim_zones",
        "fact_trips",
    }
    assert 0 < models["fact_trips"].count() <= 200
    assert warehouse.exists("fact_trips_test") and not warehouse.exists("fact_trips")
    build_models(warehouse, ["fact_trips"])
    assert list(build_models(warehouse, ["quarterly_revenue_yoy"], upstream=False)) == [
        "quarterly_revenue_yoy"
    ]
    with pytest.raises(ValueError, match="no such model"):
        build_models(warehouse, ["fact_trip"])


def test_reports_are_complete_and_fresh_regardless_of_previous_builds(
    spark, warehouse, zones
):
    def load_yellow(count):
        trips = [
            trip("2019-01-05", vendorid=vendor_id, file_month=month("2019-01"))
            for vendor_id in range(count)
        ]
        warehouse.replace_table(YELLOW.table, raw(spark, YELLOW, *trips))

    warehouse.replace_table(GREEN.table, raw(spark, GREEN))
    load_yellow(150)
    build_models(warehouse, ["fact_trips"], zone_lookup=zones, test_run=True)
    assert collect_sorted(payment_type_mix(spark, warehouse.location), "trips") == [
        (150,)
    ]
    for _ in range(2):
        assert fact_trips(spark, warehouse.location, warehouse).count() == 150
    load_yellow(160)
    assert collect_sorted(payment_type_mix(spark, warehouse.location), "trips") == [
        (160,)
    ]


def test_report_prunes_fact_partitions_outside_its_period(spark, warehouse, zones):
    pickups = [
        "2019-01-31",
        "2019-02-09",
        "2019-02-10",
        "2019-03-31 23:59:59",
        "2019-04-01",
        None,
    ]
    warehouse.replace_table(YELLOW.table, raw(spark, YELLOW, *map(trip, pickups)))
    warehouse.replace_table(GREEN.table, raw(spark, GREEN))
    facts_df = build_models(warehouse, ["fact_trips"], zone_lookup=zones)["fact_trips"]
    assert facts_df.count() == len(pickups)

    # Deliberately corrupted: the report must not open these files.
    for pruned_month in ("2019-01-01", "2019-04-01"):
        (path,) = Path(warehouse.location.removeprefix("file:")).rglob(
            f"pickup_month={pruned_month}/*.parquet"
        )
        path.write_bytes(b"not parquet")
    assert collect_sorted(
        quarterly_revenue(facts_df, Period(date(2019, 2, 10), date(2019, 4, 1))),
        "revenue",
    ) == [(20,)]


@pytest.mark.parametrize(
    "view", ["stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "dim_fhv_trips"]
)
def test_view_is_readable_by_name_from_another_session(
    spark, warehouse, awkward_dir, view
):
    register_source_tables(warehouse, awkward_dir)
    build_models(warehouse, [view])
    assert_matches_sql(
        spark.newSession().table(f"{warehouse.namespace}.{view}"),
        statement(view),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "replace", [Warehouse.replace_table, Warehouse.replace_managed_table]
)
def test_replace_preserves_table_on_failure_and_can_read_from_its_target(
    spark, warehouse, replace
):
    replace(warehouse, "numbers", spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        replace(
            warehouse,
            "numbers",
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
        )
    assert collect_sorted(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    for _ in range(2):
        replace(
            warehouse, "numbers", warehouse.read("numbers").selectExpr("id * 2 AS id")
        )
    assert collect_sorted(warehouse.read("numbers")) == [(0,), (4,), (8,)]


@pytest.mark.parametrize(("finished", "rows"), [(False, 1), (True, 2)])
def test_version_commit_is_atomic_when_interrupted(spark, warehouse, finished, rows):
    warehouse.replace_table("numbers", spark.range(1))
    with failing_once(VersionedTable, "finish", after=finished), pytest.raises(
        InterruptedError
    ):
        warehouse.replace_table("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == rows


def test_model_failure_skips_only_downstream_models(warehouse, awkward_dir):
    register_source_tables(warehouse, awkward_dir, [YELLOW, FHV])
    with pytest.raises(BuildFailed) as exc_info:
        build_models(warehouse)
    assert list(exc_info.value.failed) == ["stg_green_trips"]
    assert exc_info.value.skipped == [
        "fact_trips",
        "quarterly_revenue_yoy",
        "monthly_fare_percentiles",
    ]
    assert "fhv_second_slowest_destination" in warehouse.table_names()


def test_recovers_tables_and_views_after_catalog_loss(spark, warehouse, zones):
    warehouse.replace_table(
        FHV.table,
        raw(spark, FHV, trip("2019-01-01", FHV)),
        partition_by=["pulocationid"],
    )
    build_models(warehouse, ["dim_zones"], zone_lookup=zones)
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert define_views(reopened).keys() == {
        "fhv_trips",
        "taxi_zones",
        "dim_zones",
        "stg_fhv_trips",
        "dim_fhv_trips",
    }
    assert collect_sorted(
        spark.table(reopened.table_name("dim_fhv_trips")), "pickup_borough"
    ) == [("North",)]


def test_revenue_pipeline_resumes_after_interruption_and_groups_by_pickup_quarter(
    inbox, warehouse, tmp_path
):
    inbox.publish(YELLOW, "2019-03", trip("2019-03-31"))
    inbox.publish(YELLOW, "2019-04", trip("2019-03-31"), trip("2019-03-30"))
    inbox.publish(GREEN, "2020-01", trip("2020-01-01", GREEN))
    args = (warehouse, inbox.path, inbox.zone_file(), f"{tmp_path}/raw")
    with failing_once(Warehouse, "replace_table", after=True), pytest.raises(
        InterruptedError
    ):
        run_revenue_pipeline(*args)
    report_df, ingest_results = run_revenue_pipeline(*args)
    assert collect_sorted(report_df.drop("revenue_last_q", "growth")) == [
        (2019, 1, "Yellow", 20),
        (2020, 1, "Green", 10),
    ]
    assert [result.status for result in ingest_results] == ["missing"] * 45


def test_external_table_leaves_files_in_place_and_cannot_replace_managed_table(
    spark, inbox, warehouse
):
    inbox.publish(YELLOW, "2024-01", trip(None), trip(None))
    inbox.publish(YELLOW, "2024-02", trip("2024-02-01"))
    mtimes = get_parquet_mtimes(inbox.path)
    pattern = f"{inbox.path}/*.parquet"
    for _ in range(2):
        assert collect_sorted(
            create_external_and_managed_tables(warehouse, pattern, "trips")
        ) == [("external", 3), ("managed", 3)]
    assert get_parquet_mtimes(inbox.path) == mtimes
    assert spark.catalog.getTable(warehouse.table_name("trips")).tableType == "MANAGED"
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace_external_table("trips", pattern)
    inbox.publish(YELLOW, "2024-03", trip(None))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert collect_sorted(
        create_external_and_managed_tables(reopened, pattern, "trips")
    ) == [("external", 4), ("managed", 4)]


def test_rejects_path_traversal_in_table_names(warehouse, zones):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace_table("../zones", zones)
