"""Tests for CSV ingestion. Malformed lines are synthetic test data."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from fareline.errors import SPARK_ERRORS
from fareline.ingest import csv_loads
from fareline.ingest.zones import land_zone_file, load_zones
from fareline.sources.csv_files import list_csv_files, read_numbered_lines
from fareline.sources.csv_lines import YELLOW_CSV_SCHEMA, parse_lines
from fareline.sources.scratch import create_small_df
from tests.awkward import GOOD_CSV_FIELDS
from tests.comparing import assert_same_rows, collect_sorted
from tests.records import CSV_HEADER, make_csv_line

FIELD_PARSERS = {
    "double": float,
    "string": str,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_with_python(line):
    fields = zip(YELLOW_CSV_SCHEMA, next(csv.reader([line])), strict=True)
    return tuple(
        FIELD_PARSERS[field.dataType.simpleString()](text) if text else None
        for field, text in fields
    )


def summary(results):
    return [(result.file_name, result.status, result.rows) for result in results]


def test_malformed_lines_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        make_csv_line(): None,
        "," * 17: None,
        make_csv_line(store_and_fwd_flag='"Y,N"'): None,
        make_csv_line(fare_amount="1,000"): "field_count",
        make_csv_line(store_and_fwd_flag='Y"'): "field_count",
        '"' * 100_001: "field_count",
        CSV_HEADER: "timestamp",
        make_csv_line(tpep_dropoff_datetime="2021-02-29 00:00:00"): "timestamp",
        make_csv_line(
            tpep_pickup_datetime="2021-01-01 24:00:00", extra="$1"
        ): "timestamp",
        make_csv_line(extra="1e3"): "number",
        make_csv_line(extra=" 1"): "number",
        make_csv_line(fare_amount='"1,000"'): "number",
    }
    parsed_df = parse_lines(
        create_small_df(
            spark, [(line,) for line in expected_reasons], "line_text string"
        )
    )
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected_reasons


def test_multi_megabyte_line_parses_fully_without_affecting_next_line(spark):
    flags = ["x" * 2_000_000, "N", "a\0b"]
    lines_df = create_small_df(
        spark,
        [(make_csv_line(store_and_fwd_flag=f'"{flag}"'),) for flag in flags],
        "line_text string",
    )
    parsed_df = parse_lines(lines_df.repartition(1))
    assert collect_sorted(parsed_df, "store_and_fwd_flag", "reason") == [
        (flag, None) for flag in sorted(flags)
    ]


def test_lines_are_numbered_across_splits(spark, inbox, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = ["" if number % 50 == 0 else f"line {number}" for number in range(2, 400)]
    names = ("a [1]+%20.csv", "b.csv.gz")
    for name in names:
        inbox.publish_csv(name, *lines)
    lines_df = read_numbered_lines(
        session, list_csv_files(session, inbox.path), str(tmp_path / "work")
    )
    assert collect_sorted(lines_df) == [
        (name, *line) for name in names for line in enumerate([CSV_HEADER, *lines], 1)
    ]


def test_files_load_all_or_nothing_and_values_match_csv_module(inbox, warehouse):
    valid_lines = [
        make_csv_line(**{name: value})
        for name, values in GOOD_CSV_FIELDS.items()
        for value in values
    ]
    inbox.publish_csv("a.csv.gz", *valid_lines, "")
    inbox.publish_csv("b.csv", valid_lines[0])
    inbox.publish_csv("c.csv.gz", make_csv_line(), make_csv_line(extra="$1"))
    inbox.publish_csv("d.csv")
    for _ in range(2):
        results = csv_loads.load_csv_tables(
            warehouse, inbox.path, "trips", inbox.zone_file(), "zones"
        )
    expected = [
        ("a.csv.gz", "loaded", len(valid_lines)),
        ("b.csv", "loaded", 1),
        ("c.csv.gz", "bad_lines", 0),
    ]
    assert summary(results) == [*expected, ("d.csv", "loaded", 0)]
    assert results[2].problem == "1 with a bad number, from line 3"
    assert_same_rows(
        warehouse.read("trips").collect(),
        [parse_with_python(line) for line in [*valid_lines, valid_lines[0]]],
    )

    csv_loads.append_csv_files(warehouse, f"{inbox.path}/b.csv", "trips")
    assert warehouse.read("trips").count() == len(valid_lines) + 2


def test_truncated_gzip_is_reported_and_other_files_load(inbox, warehouse):
    inbox.publish_csv("good.csv.gz", make_csv_line())
    inbox.publish_csv(
        "short.csv.gz", *[make_csv_line(extra=str(number)) for number in range(2000)]
    )
    gzip_path = inbox.folder / "short.csv.gz"
    gzip_path.write_bytes(gzip_path.read_bytes()[:-900])
    results = csv_loads.load_csv_tables(
        warehouse, inbox.path, "trips", inbox.zone_file(), "zones"
    )
    assert summary(results) == [
        ("good.csv.gz", "loaded", 1),
        ("short.csv.gz", "unreadable", 0),
    ]
    assert warehouse.read("trips").count() == 1


def test_split_files_skip_only_header_and_are_materialized_once(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    inbox.publish_csv("a.csv", *[make_csv_line()] * 100, header=make_csv_line())
    inbox.publish_csv("b.csv", *[make_csv_line()] * 70, "", "junk")
    with csv_loads.sound_files(
        session, list_csv_files(session, inbox.path), YELLOW_CSV_SCHEMA
    ) as (trips_df, results):
        assert trips_df.count() == 100
        work_dir = Path(trips_df.inputFiles()[0].removeprefix("file:")).parent.parent
        assert {subdir.name for subdir in work_dir.iterdir()} == {"lines", "splits"}
    assert results[1].problem == "1 with a bad field_count, from line 73"


def test_conversion_loads_only_valid_gzip_files_and_overwrites_output(
    inbox, warehouse, tmp_path
):
    inbox.publish_csv("a.csv.gz", make_csv_line(), make_csv_line())
    inbox.publish_csv("b.csv.gz", make_csv_line())
    inbox.publish_csv("c.csv", make_csv_line())
    csv_loads.convert_gzipped_csv(warehouse, inbox.path, f"{tmp_path}/raw", "trips")
    inbox.publish_csv("b.csv.gz", make_csv_line(), "junk")
    results = csv_loads.convert_gzipped_csv(
        warehouse, inbox.path, f"{tmp_path}/raw", "trips"
    )
    expected = [
        ("a.csv.gz", "loaded", 2),
        ("b.csv.gz", "bad_lines", 0),
        ("c.csv", "wrong_extension", 0),
    ]
    report_df = csv_loads.build_conversion_report(warehouse.read("trips"), results)
    assert (
        summary(results)
        == collect_sorted(report_df, "file_name", "status", "rows_loaded")
        == expected
    )


def test_schema_is_inferred_from_all_rows_and_then_enforced(inbox, warehouse, tmp_path):
    header = 'Base,"Picked up",ZoneID,miles,'
    inbox.publish_csv("a.csv.gz", *["1,2019-01-01 00:00:00,7,2,"] * 50, header=header)
    inbox.publish_csv("b.csv.gz", "B2,,8,2.5,", header=header.upper())
    csv_loads.load_csv_tables(
        warehouse, inbox.path, "rides", inbox.zone_file(), "zones", schema=None
    )
    schema = "struct<base:string,picked_up:timestamp_ntz,zoneid:bigint,miles:double,field_5:string>"
    assert (
        warehouse.read("rides").schema.simpleString(),
        warehouse.read("rides").count(),
    ) == (schema, 51)

    inbox.publish_csv("c.csv.gz", "B3,,8.5,1,", header="another,header")
    assert summary(
        csv_loads.append_csv_files(warehouse, f"{inbox.path}/c*", "rides")
    ) == [("c.csv.gz", "bad_lines", 0)]
    with pytest.raises(ValueError, match="share one header"):
        csv_loads.convert_gzipped_csv(
            warehouse, inbox.path, f"{tmp_path}/raw", "rides", schema=None
        )


def test_glob_with_no_matching_files_raises(spark, inbox):
    with pytest.raises(FileNotFoundError):
        list_csv_files(spark, f"{inbox.path}/*.csv")


def test_zone_file_lands_unchanged_and_malformed_file_leaves_table_intact(
    spark, inbox, warehouse, zones, tmp_path
):
    source_path = Path(inbox.zone_file())
    landed_path = land_zone_file(spark, str(source_path), f"{tmp_path}/raw")
    assert Path(landed_path).read_bytes() == source_path.read_bytes()
    assert collect_sorted(load_zones(warehouse, landed_path)) == collect_sorted(zones)

    source_path.write_text("id,borough,zone,service_zone\nseven,North,Mill,N/A\n")
    with pytest.raises(SPARK_ERRORS):
        load_zones(warehouse, str(source_path))
    assert collect_sorted(warehouse.read("taxi_zones")) == collect_sorted(zones)
