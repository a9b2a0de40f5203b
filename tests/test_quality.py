"""Tests for the data quality audits on small handcrafted datasets."""

from dataclasses import replace
from decimal import Decimal

from fareline.feeds import YELLOW
from fareline.quality import corrections, monitoring, raw_audits
from tests.comparing import collect_sorted
from tests.records import month, raw, trip

JANUARY = month("2019-01")
NOON = "2019-01-05 12:00:00"


def test_reconciliation_preserves_nine_decimal_places_with_extreme_total(spark):
    raw_df = raw(
        spark,
        YELLOW,
        trip(NOON, total_amount=1e20, extra=0.000000001),
        trip(NOON, total_amount=10.01),
    )
    discrepancies = collect_sorted(
        raw_audits.total_reconciliation(raw_df, YELLOW),
        "checked",
        "total_too_high",
        "net_gap",
    )
    assert discrepancies == [(2, 1, Decimal("99999999999999999990.009999999"))]


def test_charge_matches_at_most_one_refund(spark):
    refund = trip(NOON, total_amount=-10.0, dolocationid=None)
    raw_df = raw(
        spark, YELLOW, trip(NOON, dolocationid=None), refund, refund, refund, trip(NOON)
    )
    assert collect_sorted(raw_audits.match_refunds(raw_df, YELLOW)) == [
        (JANUARY, 3, 1, 10, 20)
    ]


def test_each_file_version_is_diffed_against_previous_version(spark):
    def make_version_rows(version, *totals):
        return [
            trip(NOON, file_month=JANUARY, issue_no=version, total_amount=total)
            for total in totals
        ]

    original_df = raw(spark, YELLOW, *make_version_rows(1, 0.0, 0.0, float("nan")))
    corrections_df = raw(
        spark,
        YELLOW,
        *make_version_rows(2, -0.0, float("nan"), 5.0),
        *make_version_rows(4, 5.0, 5.0),
    )
    diff_df = corrections.diff_editions(original_df, corrections_df, YELLOW)
    assert collect_sorted(diff_df) == [(JANUARY, 2, 2, 1, 1), (JANUARY, 4, 1, 1, 2)]


def test_missing_low_and_high_volume_files_are_flagged(spark):
    row_counts = {"2019-01": 31, "2019-02": 28, "2019-04": 3, "2019-05": 62}
    raw_df = raw(
        spark,
        YELLOW,
        *[
            trip(NOON, file_month=month(year_month))
            for year_month in row_counts
            for _ in range(row_counts[year_month])
        ],
    )
    volumes_df = monitoring.file_volumes(
        raw_df, replace(YELLOW, last_month=month("2019-05"))
    )
    assert [row[-1] for row in collect_sorted(volumes_df)] == [
        "usual",
        "usual",
        "missing",
        "low",
        "high",
    ]


def test_each_meter_fault_is_counted(spark):
    fault_overrides = [
        {"seconds": 0},
        {"seconds": 90_000},
        {"trip_distance": 0.0},
        {"trip_distance": 50.0},
    ]
    unflagged_rows = [trip(NOON), trip(None, trip_distance=float("nan"))]
    raw_df = raw(
        spark,
        YELLOW,
        trip("2019-01-01"),
        *[trip(NOON, **overrides) for overrides in fault_overrides],
        *unflagged_rows,
    )
    assert collect_sorted(
        monitoring.meter_faults(raw_df, YELLOW).drop("file_month", "vendorid")
    ) == [(7, 1, 1, 1, 1, 1, 5)]


def test_reporting_lag_uses_earliest_file_containing_trip(spark):
    arrivals = [(NOON, "2019-01"), (NOON, "2019-02"), ("2019-01-31", "2019-03")]
    raw_df = raw(
        spark,
        YELLOW,
        *[
            trip(pickup, file_month=month(year_month))
            for pickup, year_month in arrivals
        ],
    )
    assert collect_sorted(monitoring.reporting_lags(raw_df, YELLOW)) == [
        (JANUARY, 0, 1, 0.5),
        (JANUARY, 2, 1, 1.0),
    ]
