"""Tests for reports and audits against hand-computed results for a dozen synthetic trips.

The second yellow row is dropped as a duplicate of the first, and the fourth has an unknown dropoff zone. The fact
table therefore contains two yellow trips on Monday 7 January 2019, one on Monday 6 January 2020, and one green trip
with the same trip ID as the first yellow trip.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareline.feeds import FHV, GREEN, YELLOW
from fareline.named_queries import discover_queries
from tests.comparing import collect_sorted, run_concurrently
from tests.records import ZONES, month, table, trip

JAN, FEB, APR, NOV, NEXT_JAN = map(
    month, ("2019-01", "2019-02", "2019-04", "2019-11", "2020-01")
)

YELLOW_ROWS = [
    trip("2019-01-07 08:55", total_amount=12.0, tip_amount=2.0, file_month=JAN),
    trip("2019-01-07 08:55", total_amount=11.0, file_month=FEB),
    trip(
        "2019-01-07 10:00",
        total_amount=8.0,
        fare_amount=8.0,
        trip_distance=1.0,
        payment_type=2,
        file_month=JAN,
    ),
    trip(None, dolocationid=264, fare_amount=float("nan"), file_month=JAN),
    trip(
        "2020-01-06 08:00",
        seconds=-60,
        total_amount=30.0,
        payment_type=9,
        file_month=NEXT_JAN,
    ),
]
GREEN_ROWS = [
    trip("2019-01-07 08:55", GREEN, pulocationid=3, dolocationid=1, file_month=JAN)
]
FOR_HIRE_ROWS = [
    trip("2019-01-07", FHV, sr_flag=1, affiliated_base_number="B002", file_month=JAN),
    trip(
        "2019-04-02",
        FHV,
        dispatching_base_num=" b001",
        pulocationid=999,
        file_month=FEB,
    ),
    *(
        trip(
            "2019-11-04",
            FHV,
            seconds,
            pulocationid=pickup_id,
            dolocationid=dropoff_id,
            file_month=NOV,
        )
        for pickup_id in (1, 2)
        for dropoff_id, seconds in ((3, 900), (1, 300 * pickup_id))
    ),
]
REISSUED_ROWS = [YELLOW_ROWS[2] | {"issue_no": 2}]

# Query name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "zone_revenue_yoy": (
        "service_type = 'Yellow'",
        "year, month, trips, revenue, revenue_last_year, growth",
        [(2019, 1, 2, 20, None, None), (2020, 1, 1, 30, 20, 50.0)],
    ),
    "payment_type_mix": (
        "service_type = 'Yellow'",
        "pickup_month, payment_type_description, trips, revenue, tips, trip_share",
        [
            (JAN, "Cash", 1, 8, None, 0.5),
            (JAN, "Credit card", 1, 12, 2, 0.5),
            (NEXT_JAN, "EMPTY", 1, 30, None, 1.0),
        ],
    ),
    "borough_flow_matrix": (
        "year = 2019",
        "service_type, pickup_borough, dropoff_borough, trips, revenue, fare_per_mile",
        [
            ("Green", "South", "North", 1, 10, 5.0),
            ("Yellow", "North", "South", 2, 20, 6.0),
        ],
    ),
    "daily_revenue_trend": (
        "service_type = 'Yellow' AND string(pickup_date) IN ('2019-01-13', '2019-01-14', '2020-01-06')",
        "pickup_date, trips, revenue, revenue_7d, revenue_year_ago",
        [
            (date(2019, 1, 13), 0, 0, 20, None),
            (date(2019, 1, 14), 0, 0, 0, None),
            (date(2020, 1, 6), 1, 30, 30, 20),
        ],
    ),
    "hourly_zone_flow": (
        "locationid = 1",
        "weekday, hour, pickups, dropoffs, net_inflow",
        [(1, 8, 2, 0, -2), (1, 9, 0, 1, 1), (1, 10, 1, 0, -1)],
    ),
    "service_share_by_borough": (
        "month(pickup_month) = 1",
        "pickup_borough, service_type, trips, trip_share",
        [
            ("North", "FHV", 1, 1 / 3),
            ("North", "Yellow", 2, 2 / 3),
            ("South", "Green", 1, 1.0),
        ],
    ),
    "fhv_base_monthly_activity": (
        "base = 'B001'",
        "pickup_month, trips, active_days, shared_trips, borrowed_trips, silent_months",
        [(JAN, 1, 1, 1, 1, None), (APR, 1, 1, 0, 0, 2), (NOV, 4, 1, 0, 0, 6)],
    ),
    "revenue_restatement": (
        "true",
        "pickup_month, pickup_borough, trips_before, trips_after, revenue_before, revenue_after, revenue_change",
        [(JAN, "North", 2, 2, 20, 19, -1)],
    ),
    "duplicate_key_audit": (
        "true",
        "service_type, copies, versions, kept_total, dropped_total",
        [("Yellow", 2, 2, 12, 11)],
    ),
    "raw_column_profile": (
        "feed = 'yellow' AND column_name = 'fare_amount' AND file_month = '2019-01-01'",
        "row_count, null_count, nonfinite_count, distinct_count, fraction_count, min_value, max_value",
        [(3, 0, 1, 2, 0, 8.0, 10.0)],
    ),
    "file_month_mismatch": (
        "feed != 'green' AND file_month < '2019-03-01'",
        "feed, file_month, row_count, in_month, late, stale, ahead, undated",
        [
            ("fhv", JAN, 1, 1, 0, 0, 0, 0),
            ("fhv", FEB, 1, 0, 0, 0, 1, 0),
            ("yellow", JAN, 3, 2, 0, 0, 0, 1),
            ("yellow", FEB, 1, 0, 1, 0, 0, 0),
        ],
    ),
    "unmatched_location_ids": (
        "true",
        "feed, trip_end, locationid, reason, trips",
        [
            ("fhv", "pickup", 999, "not_listed", 1),
            ("yellow", "dropoff", 264, "unknown_borough", 1),
        ],
    ),
    "fact_table_checks": (
        "NOT passed",
        "check_name, failing_rows",
        [("payment_type_accepted", 1), ("times_ordered", 1), ("tripid_unique", 2)],
    ),
}

# Query name -> (columns to compare, expected rows in output order).
EXPECTED_PROJECTIONS = {
    "quarterly_revenue_yoy": (
        "service_type, year",
        [("Green", 2019), ("Yellow", 2019), ("Yellow", 2020)],
    ),
    "fhv_second_slowest_destination": (
        "pickup_zone, p90",
        [("NOQUAY", 600.0), ("Velmora Airport", 300.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dozen")
    extra_columns = {"file_month": pa.date32()}
    tables = {
        "yellow_trips": table(YELLOW, YELLOW_ROWS, **extra_columns),
        "green_trips": table(GREEN, GREEN_ROWS, **extra_columns),
        "fhv_trips": table(FHV, FOR_HIRE_ROWS, **extra_columns),
        "yellow_reissues": table(
            YELLOW, REISSUED_ROWS, **extra_columns, issue_no=pa.int32()
        ),
        "taxi_zones": ZONES,
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")

    def run_query(name):
        result_df = discover_queries()[name](spark, str(data_dir))
        if name in EXPECTED_PROJECTIONS:
            return result_df.select(
                *EXPECTED_PROJECTIONS[name][0].split(", ")
            ).collect()
        condition, columns, _ = EXPECTED[name]
        return collect_sorted(result_df.filter(condition), *columns.split(", "))

    return run_concurrently(run_query, [*EXPECTED, *EXPECTED_PROJECTIONS])


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_values(results, name):
    assert results[name].result() == EXPECTED[name][-1]


@pytest.mark.parametrize("name", EXPECTED_PROJECTIONS)
def test_query_returns_rows_in_expected_order(results, name):
    assert results[name].result() == EXPECTED_PROJECTIONS[name][-1]


def test_boroughs_are_sorted_by_tipped_share_descending(spark, sample_dir):
    rows = discover_queries()["tipped_trip_share_by_borough"](
        spark, sample_dir
    ).collect()
    shares = [row.prop_trips_w_tips for row in rows]
    assert len(set(shares)) > 3 and shares == sorted(shares, reverse=True)
