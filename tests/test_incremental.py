"""Tests for incremental upserts: conflict resolution, write volume and failure recovery."""

from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.feeds import GREEN, YELLOW
from fareline.functions.times import month_range
from fareline.models.serving import quarterly_revenue
from fareline.models.tables import TripTables
from fareline.operators.ranking import keep_greatest
from fareline.plans import corrections, incremental
from fareline.plans.corrections import apply_corrections
from fareline.plans.incremental import FactStore, upsert_trips
from fareline.plans.queries import (
    CORRECTED_FACTS_SQL,
    apply_corrections_to_facts,
    incremental_fact_refresh,
)
from fareline.sources.files import FileSystemClient
from fareline.sources.keyed_table import KeyedTable
from fareline.sources.ledger import MonthLedger
from fareline.sources.scratch import create_small_df, stored
from fareline.statements import render_sql, statement
from tests.comparing import (
    assert_matches_sql,
    get_parquet_mtimes,
    max_partitions_per_task,
    get_physical_plan,
    collect_sorted,
    max_shuffle_rows,
)
from tests.faults import failing_once
from tests.records import month, raw, trip

SCHEMA = "id bigint, version int, month date"
KEEP_LATEST = partial(keep_greatest, keys=["id", "month"], preference=["version"])


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"], "month")


@pytest.fixture
def shuffles(monkeypatch):
    """Record the row count of the largest shuffle in each ``KeyedTable`` write."""
    row_counts, original_write = [], KeyedTable._write

    def record_and_write(table, kind, number, df):
        row_counts.append(max_shuffle_rows(df))
        original_write(table, kind, number, df)

    monkeypatch.setattr(KeyedTable, "_write", record_and_write)
    return row_counts


def session_with_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def create_versioned_df(spark, versions):
    rows = [
        (key, version, None if key is None else month(f"2019-0{key % 3 + 1}"))
        for key, version in versions
    ]
    return create_small_df(spark, rows, SCHEMA)


def upsert(table, versions):
    table.upsert(create_versioned_df(table.spark, versions), resolve=KEEP_LATEST)


def collect_versions(df):
    return collect_sorted(df, "id", "version")


def test_upsert_writes_only_incoming_keys_and_preserves_earlier_snapshots(table):
    upsert(table, [(key, 5) for key in [None, *range(100)]])
    snapshot_df = table.read()
    mtimes = get_parquet_mtimes(table.path)
    upsert(table, [(None, 6), (0, 6), (0, 7), (1, 4), (100, 1)])
    assert collect_versions(table.read()) == [
        (None, 6),
        (0, 7),
        *[(key, 5) for key in range(1, 100)],
        (100, 1),
    ]
    assert mtimes.items() <= get_parquet_mtimes(table.path).items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_parquet_mtimes(f"{table.path}/rows").keys() - mtimes
        )
        == 4
    )
    assert collect_versions(snapshot_df) == [(key, 5) for key in [None, *range(100)]]


def test_upsert_reads_full_rows_only_from_partitions_with_matching_keys(table):
    upsert(table, [(key, 1) for key in [None, *range(90)]])
    with patch.object(table, "_join_replaced", wraps=table._join_replaced) as join_spy:
        upsert(table, [(None, 2), (0, 2), (91, 2), (92, 2)])
    assert collect_sorted(join_spy.call_args.args[0].groupBy("month").count()) == [
        (None, 1),
        (month("2019-01"), 30),
    ]
    assert collect_versions(table.read()) == [
        (None, 2),
        (0, 2),
        *[(key, 1) for key in range(1, 90)],
        (91, 2),
        (92, 2),
    ]


def test_uncommitted_changes_are_never_visible(table):
    upsert(table, [])
    upsert(table, [(1, 1), (2, 1)])
    with failing_once(FileSystemClient, "touch"), pytest.raises(InterruptedError):
        upsert(table, [(1, 9), (3, 9)])
    assert collect_versions(table.read()) == [(1, 1), (2, 1)]
    upsert(table, [(2, 2)])
    assert collect_versions(table.read()) == [(1, 1), (2, 2)]


def test_write_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    @F.udf("int")
    def fail_first_attempt(key):
        attempt_number = TaskContext.get().attemptNumber()
        if attempt_number == 0 and key % 1000 == 998:
            raise OSError("failed by the test")
        return attempt_number

    def with_attempt(df):
        return df.withColumn("attempt", fail_first_attempt("id"))

    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"], "month", with_attempt
    )
    upsert(table, [(key, 1) for key in range(3000)])
    upsert(table, [(key, 2) for key in range(2000, 4000)])
    assert collect_versions(table.read()) == [
        (key, 1 + key // 2000) for key in range(4000)
    ]
    assert not table.read().filter("attempt = 1").isEmpty()


def test_named_revision_is_idempotent(table):
    upsert(table, [(1, 1), (2, 1), (3, 7)])
    for _ in range(2):
        table.revise(
            "count-up",
            candidates=lambda df: df.filter("version < 7"),
            matching=table.spark.range(2, 4),
            revised=lambda df: df.selectExpr("id", "version + 1 AS version", "month"),
        )
    assert collect_versions(table.read()) == [(1, 1), (2, 2), (3, 7)]


def test_upsert_supports_months_outside_python_date_range(table):
    for version in (1, 2):
        table.upsert(
            table.spark.range(1).selectExpr(
                "id", f"{version} AS version", "make_date(12000, 5, 1) AS month"
            )
        )
    assert collect_sorted(table.read(), "version", "year(month)") == [(2, 12000)]


def test_compaction_preserves_rows_and_removes_join_on_read(table):
    upsert(table, [(1, 1), (2, 1)])
    upsert(table, [(1, 2)])
    table.compact()
    assert collect_versions(table.read()) == [(1, 2), (2, 1)]
    assert "Join" not in get_physical_plan(table.read())
    assert collect_versions(table.spark.read.parquet(table.plain_folder())) == [
        (1, 2),
        (2, 1),
    ]
    assert len(table.superseded_folders()) == 3
    upsert(table, [(1, 3)])
    assert collect_versions(table.read()) == [(1, 3), (2, 1)]


def test_compaction_shuffles_only_upserted_rows(table, shuffles):
    upsert(table, [(key, 1) for key in [None, *range(300)]])
    upsert(table, [(0, 2), (300, 2)])
    table.compact()
    assert shuffles[-1] == 2
    assert collect_versions(table.read()) == [
        (None, 1),
        (0, 2),
        *[(key, 1) for key in range(1, 300)],
        (300, 2),
    ]


@pytest.mark.parametrize("limit", ["3k", "-1"])
def test_read_and_compaction_handle_partitions_with_many_or_few_replaced_keys(
    spark, tmp_path, limit
):
    table = KeyedTable(
        session_with_broadcast_threshold(spark, limit),
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["id"],
        "month",
    )
    january_keys = [3 * number**5 for number in range(900)]
    upsert(table, [(key, 1) for key in [None, 1, 2, 4, *january_keys]])
    upsert(table, [(key, 2) for key in [None, 1, *january_keys[1:]]])
    expected = [
        (None, 2),
        *sorted(
            [(0, 1), (1, 2), (2, 1), (4, 1), *[(key, 2) for key in january_keys[1:]]]
        ),
    ]
    assert collect_versions(table.read()) == expected
    table.compact()
    assert collect_versions(spark.read.parquet(table.plain_folder())) == expected


def test_month_filter_is_derived_from_partition_paths(table):
    month_expr = "explode(array(make_date(12000, 5, 1), make_date(-3, 1, 1), make_date(2019, 1, 1), NULL)) AS month"
    df = table.spark.range(1).selectExpr("id", "1 AS version", month_expr)
    table.upsert(df.filter("year(month) IS DISTINCT FROM 2019"))
    partition_dirs = [str(path.parent) for path in get_parquet_mtimes(table.path)]
    assert collect_sorted(
        df.filter(table.months_of(partition_dirs)), "year(month)"
    ) == [(None,), (-3,), (12000,)]


def test_rebuild_scans_source_once_and_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, shuffles
):
    session = session_with_broadcast_threshold(spark, "3k")
    table = KeyedTable(
        session, f"{tmp_path}/table", StructType.fromDDL(SCHEMA), ["id"], "month"
    )
    january_keys = [3 * number**5 for number in range(900)]
    upsert(table, [(key, 5) for key in [None, 1, 2, 4, 7, *january_keys]])
    source_versions = [
        *[(key, 2) for key in [None, 2, 4, *january_keys]],
        *[(1, -version) for version in range(5000)],
    ]
    source_df = stored(
        create_versioned_df(session, source_versions), f"{tmp_path}/source"
    )
    keys_df = create_versioned_df(
        session, [(key, 0) for key in [None, 1, 1, 7, *january_keys[1:]]]
    )
    with patch.object(table, "_finish", wraps=table._finish) as finish_spy:
        table.rebuild(keys_df, source_df, KEEP_LATEST)
    assert (
        get_physical_plan(finish_spy.call_args.args[2]).count(
            "ReadSchema: struct<id:bigint,version:int"
        )
        == 1
    )
    assert shuffles[-1] < 1000
    expected = [
        (None, 2),
        *sorted(
            [(0, 5), (1, 0), (2, 5), (4, 5), *[(key, 2) for key in january_keys[1:]]]
        ),
    ]
    assert collect_versions(table.read()) == expected


def test_top_ranked_duplicate_with_unknown_zone_removes_trip_and_suppresses_lower_ranked_rows(
    spark, zones, tmp_path
):
    files = {
        "2019-01": {},
        "2019-02": {"total_amount": 30.0, "dolocationid": 264},
        "2019-03": {"total_amount": 20.0},
    }
    df = raw(
        spark,
        YELLOW,
        *[
            trip("2019-01-31", file_month=month(name), **fields)
            for name, fields in files.items()
        ],
    )
    store = FactStore(str(tmp_path), zones)
    counts = []
    for name in files:
        assert store.refresh({YELLOW: df}, through=month(name)) == [
            ("yellow", month(name))
        ]
        counts.append(store.facts().count())
    assert counts == [1, 0, 0]


def test_refresh_resumed_after_interruption_matches_full_build(
    spark, awkward_dir, tmp_path
):
    tables = TripTables(spark, awkward_dir)
    store = FactStore(str(tmp_path), tables.zones)
    store.refresh(tables.cabs(), through=month("2019-11"))
    with failing_once(MonthLedger, "record"), pytest.raises(InterruptedError):
        store.refresh(tables.cabs())
    assert store.refresh(tables.cabs())
    assert store.refresh(tables.cabs()) == []
    assert_matches_sql(store.facts(), statement("fact_trips"), awkward_dir)


def test_refresh_of_corrected_or_emptied_month_matches_full_build(
    spark, zones, tmp_path
):
    def make_trips(year_month, issue_no, **totals):
        metadata = {"file_month": month(year_month), "issue_no": issue_no}
        return [
            trip(f"2019-01-0{day[-1]}", total_amount=total, **metadata)
            for day, total in totals.items()
        ]

    def refresh_totals(*rows):
        store.refresh({YELLOW: raw(spark, YELLOW, *january_trips, *rows)})
        return dict(
            collect_sorted(store.facts(), "day(pickup_datetime)", "total_amount")
        )

    store = FactStore(str(tmp_path), zones)
    january_trips = make_trips("2019-01", 1, day1=10.0, day2=10.0)
    assert refresh_totals(
        *make_trips("2019-02", 1, day1=30.0, day3=30.0, day4=30.0)
    ) == {1: 30, 2: 10, 3: 30, 4: 30}
    corrected_trips = make_trips("2019-02", 2, day2=20.0, day3=5.0)
    with failing_once(MonthLedger, "record"), pytest.raises(InterruptedError):
        refresh_totals(*corrected_trips)
    assert refresh_totals(*corrected_trips) == {1: 10, 2: 20, 3: 5}
    assert refresh_totals() == {1: 10, 2: 10}


def test_large_correction_does_not_shuffle_other_months_on_write_or_read(
    spark, zones, tmp_path, shuffles
):
    def make_trips(year_month, issue_no, count, total):
        pickups = (
            datetime.fromisoformat(f"{year_month}-01")
            + timedelta(seconds=i**3 % 2_000_003)
            for i in range(count)
        )
        return [
            trip(
                str(ts),
                total_amount=total,
                file_month=month(year_month),
                issue_no=issue_no,
            )
            for ts in pickups
        ]

    session = session_with_broadcast_threshold(spark, "3k")
    zones.coalesce(1).write.parquet(f"{tmp_path}/zones")
    store = FactStore(f"{tmp_path}/facts", session.read.parquet(f"{tmp_path}/zones"))
    january_trips = make_trips("2019-01", 1, 9000, 10.0)
    late_trip = trip(
        "2019-01-01", total_amount=99.0, file_month=month("2019-02"), issue_no=1
    )
    store.refresh(
        {
            YELLOW: raw(
                session,
                YELLOW,
                *january_trips,
                late_trip,
                *make_trips("2019-02", 1, 2000, 30.0),
            )
        }
    )
    shuffles.clear()
    store.refresh(
        {
            YELLOW: raw(
                session, YELLOW, *january_trips, *make_trips("2019-02", 2, 1900, 20.0)
            )
        }
    )
    assert 0 < max(*shuffles, max_shuffle_rows(store.facts())) < 4000
    assert collect_sorted(store.facts().groupBy("total_amount").count()) == [
        (10, 9000),
        (20, 1900),
    ]


def test_corrections_update_facts_and_report_after_interruption(
    spark, awkward_dir, warehouse, tmp_path
):
    args = spark, awkward_dir, f"{tmp_path}/facts", warehouse
    with failing_once(KeyedTable, "months_of"), pytest.raises(InterruptedError):
        apply_corrections_to_facts(*args)
    for _ in range(2):
        facts_df = apply_corrections_to_facts(*args)
        assert_matches_sql(facts_df, render_sql(CORRECTED_FACTS_SQL), awkward_dir)
        assert collect_sorted(
            warehouse.read("quarterly_revenue_yoy")
        ) == collect_sorted(quarterly_revenue(facts_df))


def test_reissues_skip_month_discovery_and_reaggregate_only_changed_quarters(
    spark, warehouse, zones, tmp_path
):
    def make_trips(year_month, issue_no, *pickups, total=10.0):
        metadata = {
            "file_month": year_month and month(year_month),
            "issue_no": issue_no,
        }
        return [trip(pickup, total_amount=total, **metadata) for pickup in pickups]

    versioned_trips = [
        *make_trips(
            "2019-01", 1, "2019-01-01", "2019-01-02", "2019-01-03", "2019-01-03", None
        ),
        *make_trips("2019-04", 1, "2019-04-01", "2019-04-02", total=None),
        *make_trips("2020-02", 1, "2020-02-01", "2019-12-31"),
        *make_trips("2020-03", 1, "2020-03-01"),
        *make_trips("2020-02", 2, "2020-02-01", None, total=5.0),
        *make_trips("2020-07", 3, "2020-07-01"),
        *make_trips(None, 4, "2020-11-01"),
    ]
    green_df = raw(spark, GREEN, trip("2020-01-01", GREEN, file_month=month("2020-01")))
    store = FactStore(f"{tmp_path}/facts", zones)
    with (
        patch.object(
            incremental, "_current_issues", wraps=incremental._current_issues
        ) as issues_spy,
        patch.object(
            corrections, "quarterly_revenue", wraps=quarterly_revenue
        ) as revenue_spy,
    ):
        apply_corrections(
            warehouse, store, raw(spark, YELLOW, *versioned_trips), green_df
        )
    report_df = warehouse.read("quarterly_revenue_yoy")
    assert collect_sorted(report_df) == collect_sorted(quarterly_revenue(store.facts()))
    assert collect_sorted(
        report_df, "year", "quarter", "service_type", "revenue", "growth"
    ) == [
        (2019, 1, "Yellow", 30, None),
        (2019, 2, "Yellow", None, None),
        (2020, 1, "Green", 10, None),
        (2020, 1, "Yellow", 15, -50),
        (2020, 3, "Yellow", 10, None),
    ]
    assert revenue_spy.call_args.args[0].count() == report_df.count()
    scanned_feeds = [
        feed
        for (sources, known), _ in issues_spy.call_args_list
        for feed in sources
        if feed not in known
    ]
    assert scanned_feeds == [GREEN]


def test_repeated_refresh_returns_same_report(spark, awkward_dir, tmp_path):
    incremental_fact_refresh(spark, awkward_dir, str(tmp_path))
    rerun_df = incremental_fact_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, statement("incremental_fact_refresh"), awkward_dir)


def test_upsert_prefers_higher_issue_no_regardless_of_amount_and_never_deletes(
    spark, tmp_path
):
    first_df = raw(
        spark, YELLOW, trip("2019-01-01", issue_no=1), trip("2019-01-02", issue_no=1)
    )
    second_df = raw(
        spark,
        YELLOW,
        trip("2019-01-01", issue_no=2, total_amount=None),
        trip("2019-01-03", issue_no=2),
    )
    for batch_df in (first_df, second_df, first_df):
        result_df = upsert_trips(str(tmp_path), batch_df, YELLOW)
    assert collect_sorted(
        result_df, "day(pickup_datetime)", "issue_no", "total_amount"
    ) == [(1, 2, None), (2, 1, 10), (3, 2, 10)]


def test_corrections_spanning_many_months_limit_partitions_per_write_task(
    spark, warehouse, zones, tmp_path
):
    months = month_range(month("2015-01"), month("2020-12"))
    trips_df = raw(
        spark,
        YELLOW,
        *[
            trip(str(file_month), file_month=file_month, issue_no=1)
            for file_month in months
        ],
    )
    store = FactStore(f"{tmp_path}/facts", zones)
    apply_corrections(warehouse, store, trips_df.coalesce(1), raw(spark, GREEN))
    assert collect_sorted(store.facts(), "date(pickup_datetime)") == [
        (file_month,) for file_month in months
    ]
    assert max_partitions_per_task(f"{store.path}/{YELLOW.table}") <= 64
