"""Synthetic source tables with many edge cases, including deliberately malformed CSV lines."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fareline.feeds import FHV, GREEN, YELLOW, Feed
from fareline.sources.csv_lines import YELLOW_CSV_SCHEMA
from tests.records import CSV_HEADER, ZONES, make_csv_line, table, trip

_EDGE_CASE_TIMESTAMPS = (
    "1500-02-28 12:00:00",
    "1969-12-31 23:59:59.5",
    "2018-12-29 00:00:00",
    "2018-12-31 23:59:59.999999",
    "2019-01-01 00:00:00",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00.120",
    "2020-02-29 23:55:00",
    "2020-12-31 23:59:59.999999",
    "2021-01-01 00:00:00",
    "2058-01-01 00:00:00",
)
_DURATION_SECONDS = (
    60,
    60,
    300,
    300,
    301,
    900,
    1500,
    0,
    0.2,
    -5,
    10_800,
    86_400,
    86_400.5,
    900_000,
    None,
)
_CODES = (
    *[1.0, 2.0] * 8,
    0.0,
    -0.0,
    0.5,
    1.5,
    2.5,
    -0.5,
    3.0,
    6.0,
    7.0,
    0.49999999999999994,
    1e30,
    nan,
    inf,
    None,
)
_AMOUNTS = (
    *[2.5, 10.0, 12.35] * 5,
    0.0,
    -0.0,
    -10.0,
    0.1234567895,
    1.0000000004,
    98765432.123,
    1e30,
    nan,
    -inf,
    None,
)
_LOCATIONS = (*[1, 2, 3, 4, 5, 6] * 4, 7, 264, 999, -1, None)
_FIRST_INEXACT_DOUBLE_INT = 2**53 + 1
_BASES = (
    "B001",
    "B001",
    "b001",
    " B001 ",
    "B002",
    "B002",
    "bß3",
    "\tB002",
    "",
    "  ",
    None,
)
_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ("vendorid", "passenger_count", "ratecodeid", "payment_type", "trip_type"),
        _CODES,
    ),
    **dict.fromkeys(("pulocationid", "dolocationid"), _LOCATIONS),
    **dict.fromkeys(("dispatching_base_num", "affiliated_base_number"), _BASES),
    "store_and_fwd_flag": ("N", "N", "Y", "n", " N", "", "Ｎ", "\U0001f695", None),
    "sr_flag": (None, None, 0, 1, -1),
}

GOOD_CSV_FIELDS = {
    "tpep_pickup_datetime": (
        "",
        '""',
        '"2020-02-29 23:59:59"',
        "2021-03-14 02:30:00",
        "1582-10-10 00:00:00",
    ),
    "store_and_fwd_flag": (
        "",
        '""',
        " y ",
        '"a,b"',
        '""""',
        '"say ""no"""',
        "\\",
        '"\\"',
        "null",
        "#",
        "é",
    ),
    "pulocationid": ("", "2", "2.0", "2.5", "264", "7", "999", '"4"'),
    "tip_amount": ("", "-0", "-1.50", "007", "1234567890123456789"),
}
_BAD_CSV_FIELDS = (
    *(
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "$5",
        "1,000",
        '"1,000"',
        "٣",
        '"1',
        '1"',
        '"1"2',
        "x" * 30_000,
    ),
    *(
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-1-1 0:00:00",
        "01/02/2021 10:00",
    ),
)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all source tables to ``output_dir`` and return its path."""
    rng = Random(7)
    month_column = {"file_month": pa.date32()}
    yellow = _generate_trips(rng, YELLOW, 900)
    fhv = _generate_trips(rng, FHV, 700)
    yellow += [
        trip(
            "2019-07-02",
            pulocationid=_FIRST_INEXACT_DOUBLE_INT,
            file_month=date(2019, 7, 1),
        )
    ]
    yellow_2024 = [
        row
        | {
            name: rng.choice((1, 2, 2, 6, None))
            for name in _VALUES_BY_COLUMN
            if _VALUES_BY_COLUMN[name] is _CODES
        }
        for row in _generate_trips(
            rng, YELLOW, 200, [datetime(2024, 3, 1), datetime(2024, 3, 15)]
        )
    ]
    integer_types = dict.fromkeys(
        ("passenger_count", "ratecodeid", "payment_type"), pa.int32()
    ) | {"vendorid": pa.int64()}
    fhv_reissues = [
        row for row in fhv if row["file_month"] in (date(2019, 3, 1), date(2019, 11, 1))
    ]
    fhv_reissues.append(
        trip("2019-03-05", FHV, dolocationid=2.5, file_month=date(2019, 3, 1))
    )
    schema_overrides = {
        "pulocationid": pa.float64(),
        "dolocationid": pa.float64(),
        "sr_flag": None,
    }
    tables = {
        "yellow_trips": table(YELLOW, yellow, **month_column),
        "green_trips": table(GREEN, _generate_trips(rng, GREEN, 500), **month_column),
        "fhv_trips": table(FHV, fhv, **month_column),
        "yellow_trips_2024": table(
            YELLOW,
            yellow_2024,
            **integer_types,
            core_zone_fee=pa.float64(),
            **month_column,
        ),
        "yellow_reissues": table(
            YELLOW, _generate_reissues(rng, yellow), **month_column, issue_no=pa.int32()
        ),
        "fhv_reissues": table(
            FHV, fhv_reissues, **schema_overrides, trip_note=pa.string(), **month_column
        ),
        "yellow_csv_lines": pa.Table.from_pylist(_generate_csv_lines(rng)),
        "taxi_zones": ZONES,
    }
    for name, arrow_table in tables.items():
        pq.write_table(
            arrow_table.slice(0, 0) if empty else arrow_table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_trips(
    rng: Random, feed: Feed, count: int, anchor_dates: list[datetime] | None = None
) -> list[dict]:
    """Generate trips near ``anchor_dates``, which default to a few month boundaries.

    Many rows duplicate an earlier trip, with at most one value changed.
    """
    anchor_dates = anchor_dates or [
        datetime(year, month, 1) for year in (2019, 2020) for month in (1, 3, 7, 11, 12)
    ]
    value_columns = [
        name for name in feed.schema.names if name not in (feed.pickup, feed.dropoff)
    ]
    rows: list[dict] = []
    while len(rows) < count:
        anchor_date = rng.choice(anchor_dates)
        if rows and rng.random() < 0.4:
            name = rng.choice(value_columns)
            row = rng.choice(rows) | {
                name: rng.choice(_VALUES_BY_COLUMN.get(name, _AMOUNTS))
            }
        else:
            typical_pickup = anchor_date + timedelta(
                hours=rng.randrange(-80, 120, 2), minutes=rng.choice((0, 0, 5))
            )
            pickup = (
                typical_pickup
                if rng.random() < 0.85
                else rng.choice((*_EDGE_CASE_TIMESTAMPS, None))
            )
            values = {
                name: rng.choice(_VALUES_BY_COLUMN.get(name, _AMOUNTS))
                for name in value_columns
            }
            row = trip(pickup, feed, rng.choice(_DURATION_SECONDS), **values)
        rows.append(row | {"file_month": anchor_date.date().replace(day=1)})
    return rows


def _generate_reissues(rng: Random, original_rows: list[dict]) -> list[dict]:
    editions = [(date(2019, 3, 1), 2), (date(2019, 3, 1), 5), (date(2020, 11, 1), 2)]
    corrected = [
        row
        | {"issue_no": issue_no}
        | ({"total_amount": rng.choice(_AMOUNTS)} if rng.random() < 0.3 else {})
        for file_month, issue_no in editions
        for row in original_rows
        for _ in range(
            rng.choice((0, 1, 1, 1, 2)) if row["file_month"] == file_month else 0
        )
    ]
    return [*corrected, trip("2020-12-30", file_month=date(2021, 2, 1), issue_no=3)]


def _generate_csv_lines(rng: Random) -> list[dict]:
    def make_valid_line() -> str:
        return make_csv_line(
            **{name: rng.choice(values) for name, values in GOOD_CSV_FIELDS.items()}
        )

    malformed_lines = [
        make_csv_line(**{name: field})
        for field in _BAD_CSV_FIELDS
        for name in YELLOW_CSV_SCHEMA.names[:7:2]
    ]
    files = {
        "a b+c%20.csv.gz": [make_valid_line() for _ in range(60)]
        + ["", make_csv_line(), make_csv_line()],
        "plain[1].csv": [make_valid_line() for _ in range(20)],
        "header_only.csv.gz": [],
        "upper.CSV.gz": [make_csv_line()],
        "_odd/näme:*.csv.gz": [make_csv_line()],
        "damaged.csv.gz": [
            make_valid_line(),
            *malformed_lines,
            "",
            " ",
            CSV_HEADER,
            make_csv_line()[:40],
            make_csv_line() * 2,
            "," * 17,
            make_valid_line(),
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate([CSV_HEADER, *lines], 1)
    ]
