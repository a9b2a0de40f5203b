"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fareline.feeds import YELLOW
from fareline.models import serving
from fareline.models.tables import TripTables
from fareline.named_queries import discover_queries
from fareline.plans import layouts
from fareline.plans.queries import trip_location_columns, trip_record_count
from tests.comparing import get_physical_plan, collect_sorted
from tests.records import raw, trip


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def revenue_plan(spark, sample_dir):
    return get_physical_plan(
        serving.quarterly_revenue(TripTables(spark, sample_dir).facts("total_amount"))
    )


def test_counts_and_projections_prune_columns(spark, sample_dir):
    assert "ReadSchema: struct<>" in get_physical_plan(
        trip_record_count(spark, sample_dir)
    )
    projected_df = trip_location_columns(spark, sample_dir, ["pulocationid"])
    assert "ReadSchema: struct<pulocationid:bigint>" in get_physical_plan(projected_df)


def test_zero_fare_filter_is_pushed_down_and_matches_signed_zeros(spark, inbox):
    for year_month, fare in {
        "2024-01": 0.0,
        "2024-02": -0.0,
        "2024-03": 1e-300,
    }.items():
        inbox.publish(
            YELLOW,
            year_month,
            *[
                trip(None, fare_amount=amount)
                for amount in (fare, float("nan"), None, -1.0)
            ]
        )
    zero_fares_df = layouts.zero_fares(spark.read.parquet(inbox.path))
    assert (
        "GreaterThan(fare_amount" in get_physical_plan(zero_fares_df)
        and zero_fares_df.count() == 2
    )


def test_revenue_pushes_down_date_filters_and_prunes_unused_tie_breakers(revenue_plan):
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in revenue_plan
    assert "LessThan(lpep_pickup_datetime" in revenue_plan
    assert "tolls_amount" not in revenue_plan


def test_revenue_deduplicates_before_shuffle_and_broadcasts_zones(revenue_plan):
    operators = parse_plan_operators(revenue_plan)
    assert revenue_plan.index("partial_max(struct(") < revenue_plan.index(
        "hashpartitioning(pickup_datetime"
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in operators


@pytest.mark.parametrize("name", ["duplicate_key_audit", "refund_matching"])
def test_audits_filter_before_shuffle_and_match_non_broadcast_results(
    spark, awkward_dir, name
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_df, shuffled_df = (
        discover_queries()[name](session, awkward_dir)
        for session in (spark, no_broadcast_session)
    )
    operators = parse_plan_operators(get_physical_plan(broadcast_df))
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert collect_sorted(broadcast_df) == collect_sorted(shuffled_df) != []


def test_lookup_above_threshold_is_not_broadcast(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_physical_plan(TripTables(session, sample_dir).facts())


@pytest.mark.parametrize(
    "name",
    [
        "daily_revenue_trend",
        "fhv_trips_slower_than_p90",
        "peak_concurrent_trips",
        "refund_matching",
    ],
)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_stages(
    spark, sample_dir, name
):
    plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition", plan
    )


def test_partitioned_table_preserves_rows_sorts_by_vendor_and_prunes_partitions(
    spark, warehouse
):
    dropoff_times = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-15",
        "2024-03-15 00:00:01",
        None,
    ]
    rows = [
        trip(dropoff, seconds=0, vendorid=vendor_id)
        for vendor_id, dropoff in enumerate(dropoff_times)
    ]
    rows += [trip("2024-04-01", seconds=i, vendorid=10 + i % 3) for i in range(300)]
    raw_df = raw(spark, YELLOW, *rows)
    partitioned_df = layouts.partition_by_dropoff(warehouse, raw_df, "by_date")
    assert collect_sorted(partitioned_df, *raw_df.columns) == collect_sorted(raw_df)

    partition_files = list(
        Path(warehouse.location.removeprefix("file:")).rglob(
            "dropoff_date=2024-04-01/*.parquet"
        )
    )
    vendor_ids_per_file = [
        pq.ParquetFile(path).read()["vendorid"].to_pylist() for path in partition_files
    ]
    assert sum(map(len, vendor_ids_per_file)) == 300 and all(
        ids == sorted(ids) for ids in vendor_ids_per_file
    )

    # Corrupt these files to verify partition pruning: the range query must not open them.
    for path in partition_files:
        path.write_bytes(b"not parquet")
    for df in (raw_df, partitioned_df):
        filtered_df = layouts.filter_by_dropoff_range(
            df, datetime(2024, 3, 1), datetime(2024, 3, 15)
        )
        assert collect_sorted(filtered_df, "vendorid") == [(1,), (2,)]
