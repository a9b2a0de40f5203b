"""Tests for the streaming jobs, covering incremental file ingestion and failures between batch write and commit."""

from datetime import datetime
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareline.feeds import FHV, GREEN, YELLOW
from fareline.sources import keyed_table
from fareline.sources.keyed_table import KeyedTable
from fareline.sources.monthly_table import MonthlyTable
from fareline.sources.scratch import stored
from fareline.streaming.arrivals import TriggerConfig, is_on_time, read_rejected_files
from fareline.streaming.facts import keep_facts_current
from fareline.streaming.landing import (
    edition_totals,
    keep_newest_editions,
    land_arriving_files,
)
from fareline.streaming.sessions import keep_base_sessions
from fareline.streaming.totals import keep_borough_tips, keep_hourly_revenue
from tests.comparing import get_parquet_mtimes, get_physical_plan, collect_sorted
from tests.faults import failing_once
from tests.records import month, raw, trip

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
JANUARY = month("2019-01")
FEBRUARY = month("2019-02")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_on_time_window_spans_three_days_before_month_to_one_day_after(spark):
    pickups = [
        "2019-01-28 23:59:59.999999",
        "2019-01-29",
        "2019-03-01 23:59:59.999999",
        "2019-03-02",
        None,
    ]
    raw_df = raw(
        spark, YELLOW, *[trip(pickup, file_month=FEBRUARY) for pickup in pickups]
    )
    assert [
        on_time for (on_time,) in raw_df.select(is_on_time(YELLOW.pickup)).collect()
    ] == [False, True, True, False, False]


def test_landing_ingests_files_once_preserves_duplicates_and_ignores_corrections(
    spark, inbox, output
):
    assert land_arriving_files(spark, YELLOW, inbox.path, output).count() == 0
    inbox.publish(YELLOW, "2019-02", trip(None), trip(None))
    land_arriving_files(spark, YELLOW, inbox.path, output)
    inbox.publish(YELLOW, "2019-01", trip("2058-01-01"))
    inbox.publish(YELLOW, "2019-02", trip(None), issue_no=2)
    for _ in range(2):
        landed_df = land_arriving_files(spark, YELLOW, inbox.path, output)
        assert collect_sorted(landed_df, "file_month", "pulocationid") == [
            (JANUARY, 1.0),
            (FEBRUARY, 1.0),
            (FEBRUARY, 1.0),
        ]


def test_landing_conforms_compatible_schemas_and_rejects_invalid_files(
    spark, inbox, output
):
    inbox.publish(YELLOW, "2019-01", trip(None))
    inbox.publish(
        YELLOW,
        "2019-02",
        trip(None, VendorID=2),
        vendorid=None,
        VendorID=pa.int64(),
        new_fee=pa.float64(),
    )
    inbox.publish(
        YELLOW, "2019-03", trip(None, pulocationid=1.5), pulocationid=pa.float64()
    )
    inbox.publish(YELLOW, "2019-04", trip(None), vendorid=None)
    # Deliberately corrupted for the test.
    inbox.publish(YELLOW, "2019-05").write_bytes(b"not parquet")
    with inbox.publish(YELLOW, "2019-06", trip(None)).open(
        "r+b"
    ) as file_with_valid_footer:
        file_with_valid_footer.write(b"\xff" * 100)
    for _ in range(2):
        landed_df = land_arriving_files(spark, YELLOW, inbox.path, output)
        assert collect_sorted(landed_df, "file_month", "vendorid") == [
            (JANUARY, 1.0),
            (FEBRUARY, 2.0),
        ]
    cast_error, missing_column_error, *read_errors = (
        reason
        for _, reason in collect_sorted(
            read_rejected_files(spark, output), "file_name", "reason"
        )
    )
    assert (cast_error, missing_column_error) == (
        "a cast would change pulocationid",
        "no column vendorid",
    )
    assert ["READ_FILE" in reason for reason in read_errors] == [True, True]


def test_keeps_all_parts_of_latest_edition_regardless_of_order_and_batching(
    spark, inbox, output
):
    inbox.publish(YELLOW, "2019-01", trip(None, total_amount=1.0))
    inbox.publish(YELLOW, "2019-02", trip(None, total_amount=None))
    keep_newest_editions(spark, YELLOW, inbox.path, output)
    february_mtimes = get_parquet_mtimes(
        f"{output}/yellow_editions/file_month={FEBRUARY}"
    )

    inbox.publish(
        YELLOW, "2019-01", trip(None, total_amount=3.0), issue_no=3, part="a.parquet"
    )
    inbox.publish(YELLOW, "2019-01", trip(None, total_amount=2.0), issue_no=2)
    inbox.publish(
        YELLOW, "2019-01", trip(None, total_amount=3.0), issue_no=3, part="b.parquet"
    )
    with failing_once(MonthlyTable, "overwrite", after=True), pytest.raises(
        StreamingQueryException
    ):
        keep_newest_editions(spark, YELLOW, inbox.path, output, ONE_FILE_PER_BATCH)
    latest_df = keep_newest_editions(
        spark, YELLOW, inbox.path, output, ONE_FILE_PER_BATCH
    )
    assert collect_sorted(edition_totals(latest_df)) == [
        (JANUARY, 3, 2, 6),
        (FEBRUARY, 1, 1, 0),
    ]
    assert (
        february_mtimes
        and february_mtimes.items() <= get_parquet_mtimes(output).items()
    )


def test_deduplication_keeps_highest_ranked_record_over_first_seen(
    spark, inbox, zones, output
):
    inbox.publish(
        YELLOW,
        "2019-01",
        trip("2019-01-01"),
        trip("2019-01-02"),
        trip("2019-01-03"),
        trip(None),
    )
    keep_facts_current(spark, inbox.path, zones, output)
    higher_ranked = trip("2019-01-01", total_amount=11.0)
    lower_ranked = trip("2019-01-02", total_amount=9.0)
    inbox.publish(
        YELLOW,
        "2020-12",
        higher_ranked,
        lower_ranked,
        trip("2019-01-03", total_amount=11.0, pulocationid=None),
    )
    inbox.publish(GREEN, "2019-01", trip("2019-01-01", GREEN))
    with failing_once(KeyedTable, "upsert", after=True), pytest.raises(
        StreamingQueryException
    ):
        keep_facts_current(spark, inbox.path, zones, output)
    facts_df = keep_facts_current(spark, inbox.path, zones, output)
    expected = [
        ("Green", 1, 10),
        ("Yellow", None, 10),
        ("Yellow", 1, 11),
        ("Yellow", 2, 10),
    ]
    assert (
        collect_sorted(facts_df, "service_type", "day(pickup_datetime)", "total_amount")
        == expected
    )


def test_upsert_materializes_only_batch_keys_for_existing_months(
    spark, inbox, zones, output, monkeypatch
):
    materialized = []

    def stored_spy(df, directory):
        materialized.append((df.columns, df.count()))
        return stored(df, directory)

    monkeypatch.setattr(keyed_table, "stored", stored_spy)
    inbox.publish(YELLOW, "2019-01", trip("2019-01-01"), trip(None))
    duplicates = [
        trip(pickup, total_amount=11.0) for pickup in ("2019-01-01", "2019-01-01", None)
    ]
    null_vendor_trip = trip("2019-01-01", total_amount=99.0, vendorid=None)
    inbox.publish(
        YELLOW,
        "2019-02",
        *duplicates,
        null_vendor_trip,
        trip("2019-02-01"),
        trip("2019-02-01"),
    )
    inbox.publish(YELLOW, "2019-03")
    facts_df = keep_facts_current(spark, inbox.path, zones, output, ONE_FILE_PER_BATCH)
    assert collect_sorted(facts_df, "month(pickup_datetime)", "total_amount") == [
        (None, 11),
        (1, 11),
        (2, 10),
    ]
    key_columns = ["pickup_datetime", "vendorid", "service_type", "pickup_month"]
    assert materialized == [(key_columns, 3), (key_columns, 0)]


def test_file_with_valid_keys_and_corrupt_amounts_does_not_overwrite_trips(
    spark, inbox, zones, output
):
    inbox.publish(YELLOW, "2019-01", trip("2019-01-01"))
    path = inbox.publish(YELLOW, "2019-02", trip("2019-01-01", total_amount=11.0))
    amount_chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(YELLOW.published_schema.names.index("total_amount"))
    )
    # Deliberately corrupted for the test.
    with path.open("r+b") as file:
        file.seek(amount_chunk.dictionary_page_offset)
        file.write(b"\xff" * amount_chunk.total_compressed_size)
    assert collect_sorted(
        keep_facts_current(spark, inbox.path, zones, output, ONE_FILE_PER_BATCH),
        "total_amount",
    ) == [(10,)]
    assert collect_sorted(read_rejected_files(spark, output), "file_name") == [
        (path.name,)
    ]


def test_invalid_timestamps_are_quarantined_without_making_other_rows_late(
    spark, inbox, output
):
    inbox.publish(
        YELLOW, "2019-02", trip("2019-02-27 08:10"), trip("2058-01-01"), trip(None)
    )
    inbox.publish(
        YELLOW,
        "2019-03",
        trip("2019-04-01 23:59", pulocationid=None, total_amount=None),
        part="a.parquet",
    )
    earlier_trips = [
        trip("2019-02-26"),
        trip("2019-02-27 08:50"),
        trip("2019-03-10 02:30"),
    ]
    inbox.publish(YELLOW, "2019-03", *earlier_trips, part="b.parquet")
    with failing_once(KeyedTable, "upsert", after=True), pytest.raises(
        StreamingQueryException
    ):
        keep_hourly_revenue(spark, inbox.path, output, ONE_FILE_PER_BATCH)
    assert collect_sorted(
        keep_hourly_revenue(spark, inbox.path, output, ONE_FILE_PER_BATCH)
    ) == [
        (datetime(2019, 2, 26), 1, 1, 10),
        (datetime(2019, 2, 27, 8), 1, 2, 20),
        (datetime(2019, 3, 10, 2), 1, 1, 10),
        (datetime(2019, 4, 1, 23), None, 1, 0),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/set_aside"), YELLOW.pickup) == [
        (None,),
        (datetime(2058, 1, 1),),
    ]


def test_out_of_order_months_are_counted_across_restart_and_compaction(
    spark, inbox, output
):
    for year_month in ("2019-04", "2019-05", "2019-01"):
        inbox.publish(YELLOW, year_month, trip(f"{year_month}-05"))
    for _ in range(2):
        totals_df = keep_hourly_revenue(
            spark, inbox.path, output, TriggerConfig(files_per_batch=1, compact_every=2)
        )
        assert collect_sorted(totals_df, "month(hour_start)", "trips") == [
            (1, 1),
            (4, 1),
            (5, 1),
        ]
    assert "Join" not in get_physical_plan(totals_df)


def test_tip_metrics_are_cumulative_ratios(spark, inbox, zones, output):
    assert keep_borough_tips(spark, inbox.path, zones, output).count() == 0
    inbox.publish(YELLOW, "2019-02", trip(None, tip_amount=5.0))
    assert collect_sorted(keep_borough_tips(spark, inbox.path, zones, output)) == [
        ("North", 0.5, 1.0, 1)
    ]
    inbox.publish(
        YELLOW,
        "2019-01",
        trip(None, pulocationid=2),
        trip(None),
        trip(None, pulocationid=999),
    )
    tips_df = keep_borough_tips(spark, inbox.path, zones, output)
    assert collect_sorted(tips_df) == [
        (None, None, 0.0, 1),
        ("North", 0.1667, 0.3333, 3),
    ]


def test_stream_does_not_modify_spark_session_config(spark, inbox, zones, output):
    inbox.publish(YELLOW, "2019-01", trip(None))
    with patch.object(type(spark.conf), "set") as mock_conf_set:
        keep_borough_tips(spark, inbox.path, zones, output)
    mock_conf_set.assert_not_called()


def test_late_arriving_pickup_merges_two_sessions_exactly_once(spark, inbox, output):
    def make_fhv_trip(pickup, base="B001"):
        return trip(pickup, FHV, dispatching_base_num=base)

    inbox.publish(
        FHV,
        "2019-01",
        make_fhv_trip("2019-01-02"),
        make_fhv_trip("2019-01-31 14:00"),
        make_fhv_trip("2019-02-01 02:00"),
    )
    assert keep_base_sessions(spark, inbox.path, output).count() == 3
    ignored_trips = [
        make_fhv_trip("2019-01-02 01:00"),
        make_fhv_trip("2019-02-05", base=" "),
        make_fhv_trip(None),
    ]
    inbox.publish(
        FHV,
        "2019-02",
        make_fhv_trip("2019-01-31 20:00", base=" b001"),
        make_fhv_trip("2019-02-01 08:00:01"),
        *ignored_trips,
    )
    with failing_once(KeyedTable, "revise", after=True), pytest.raises(
        StreamingQueryException
    ):
        keep_base_sessions(spark, inbox.path, output)
    assert collect_sorted(keep_base_sessions(spark, inbox.path, output)) == [
        ("B001", datetime(2019, 1, 2), datetime(2019, 1, 2), 1),
        ("B001", datetime(2019, 1, 31, 14), datetime(2019, 2, 1, 2), 3),
        ("B001", datetime(2019, 2, 1, 8, 0, 1), datetime(2019, 2, 1, 8, 0, 1), 1),
    ]
