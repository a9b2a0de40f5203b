"""Builders for trip records and source files. All locations, bases and trips are synthetic test data."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fareline.feeds import FHV, YELLOW, Feed
from fareline.sources.csv_lines import YELLOW_CSV_SCHEMA
from fareline.sources.monthly_files import file_name

ZONES = pa.table(
    list(
        zip(
            (1, "North", "Velmora Airport", "Air Terminal"),
            (2, "North", "NOQUAY", "Boro Area"),
            (3, "South", "Twin Mills", "BoroBoro"),
            (4, "South", "Twin Mills", "boro"),
            (5, "unknown", None, None),
            (6, "East ", ' Café "Nord", pier\\2 ', "N/A"),
            (7, None, "Adrift", "NA"),
            (264, "Unknown", "Unknown", "N/A"),
            strict=True,
        )
    ),
    names=["locationid", "borough", "zone", "service_zone"],
)

CSV_HEADER = ",".join(YELLOW_CSV_SCHEMA.names).title()
_CSV_FIELDS = "1,2021-01-05 10:00:00,2021-01-05 10:10:00,1,2.5,1,N,1,3,1,10,0.5,0.5,2,0,0.3,13.3,".split(
    ","
)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def trip(
    pickup: str | datetime | None,
    feed: Feed = YELLOW,
    seconds: float | None = 600,
    **values: object,
) -> dict:
    """Build a trip record for ``feed`` from zone 1 to zone 3, with ``values`` overriding the defaults."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    defaults = {
        feed.pickup: start,
        feed.dropoff: end,
        "pulocationid": 1,
        "dolocationid": 3,
    }
    if feed is FHV:
        return defaults | {"dispatching_base_num": "B001"} | values
    taxi_defaults = {
        "vendorid": 1,
        "payment_type": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    return defaults | taxi_defaults | values


def table(feed: Feed, rows: Iterable[dict], **types: pa.DataType | None) -> pa.Table:
    """Build an Arrow table in the feed's published schema. ``types`` retypes or adds columns; ``None`` drops one."""
    columns = {
        field.name: field.type for field in to_arrow_schema(feed.published_schema)
    } | types
    schema = pa.schema(
        {name: dtype for name, dtype in columns.items() if dtype is not None}
    )
    return pa.Table.from_pylist(list(rows), schema)


def raw(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        table(feed, rows, file_month=pa.date32(), issue_no=pa.int32())
    )


def make_csv_line(**overrides: str) -> str:
    """Build a CSV data line from valid defaults, overriding the given fields."""
    return ",".join(
        (
            dict(zip(YELLOW_CSV_SCHEMA.names, _CSV_FIELDS, strict=True)) | overrides
        ).values()
    )


class SourceDirectory:
    """A source directory that simulates files being published in sequence."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder, self.path = folder, str(folder)
        self._clock = 1_600_000_000

    def publish(
        self,
        feed: Feed,
        yyyy_mm: str,
        *rows: dict,
        issue_no: int = 1,
        part: str = "",
        **types: pa.DataType | None,
    ) -> Path:
        """Write a monthly file, or one ``part`` of it, with an mtime 30 days after the previous file's."""
        path = self.folder / file_name(feed, month(yyyy_mm), issue_no) / part
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table(feed, rows, **types), path)
        self._clock += 30 * 86_400
        os.utime(path, (self._clock, self._clock))
        return path

    def publish_csv(self, name: str, *lines: str, header: str = CSV_HEADER) -> None:
        content = "\n".join([header, *lines, ""]).encode()
        (self.folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    def zone_file(self) -> str:
        path = self.folder.parent / "zones.csv"
        pyarrow.csv.write_csv(ZONES, path)
        return str(path)
