"""Test the CLI end to end, from source files to query results."""

import shlex

import pyarrow as pa
import pytest

from fareline.cli import main
from fareline.feeds import FHV, GREEN, YELLOW
from fareline.named_queries import discover_queries
from fareline.plans.incremental import FactStore
from fareline.plans.queries import vendors_in_dropoff_range
from tests.comparing import get_parquet_mtimes, collect_sorted
from tests.records import make_csv_line, trip


@pytest.fixture
def fareline(spark, inbox, warehouse, tmp_path):
    """Return a CLI runner that expands placeholders such as ``{source}`` into an option and its value."""
    options = {
        "source": f"--source {inbox.path}",
        "raw": f"--raw {tmp_path}/raw",
        "zones": f"--zone-file {inbox.zone_file()}",
        "namespace": f"--namespace {warehouse.namespace}",
        "data": f"--data {warehouse.location}",
        "output": f"--output {tmp_path}/output",
        "save": f"--save {tmp_path}/saved",
    }
    return lambda command: main(shlex.split(command.format(**options)), spark)


def test_end_to_end_from_monthly_files_to_reports(
    fareline, spark, inbox, warehouse, zones, tmp_path, capsys
):
    for feed in (YELLOW, GREEN, FHV):
        inbox.publish(feed, "2019-01", trip("2019-01-05", feed))
    assert fareline("build {namespace}") == 1
    assert fareline("check-files --feed green {source}") == 0
    assert (
        fareline("ingest --feed green {source} {raw} --first 2019-01 --last 2019-01")
        == 0
    )
    assert fareline("ingest --feed yellow {source} {raw} --last 2019-02") == 1
    assert fareline("ingest-new --feed fhv {source} {raw}") == 0
    assert fareline("load-zones {namespace} {zones} {raw}") == 0
    assert fareline("load-sources {namespace} {raw}") == 0
    assert fareline("build {namespace}") == 0
    assert collect_sorted(warehouse.read("quarterly_revenue_yoy"), "revenue") == [
        (10,),
        (10,),
    ]

    assert fareline("refresh-facts {namespace} {output} --compact") == 0
    assert fareline("compact-facts {output}") == fareline("count-values {raw}") == 0
    expected_facts_df = warehouse.read("fact_trips").drop("pickup_month")
    assert collect_sorted(
        FactStore(f"{tmp_path}/output", zones).facts()
    ) == collect_sorted(expected_facts_df)
    assert fareline("{save} query row_loss_funnel {data}") == 0
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/saved"), "raw_rows", "kept")
        == [(1, 1)] * 3
    )
    percentiles_df = discover_queries()["monthly_fare_percentiles_exact"](
        spark, warehouse.location
    )
    assert not any("fact_trips" in path for path in percentiles_df.inputFiles())
    assert collect_sorted(percentiles_df, "service_type", "p90") == [
        ("Green", 10.0),
        ("Yellow", 10.0),
    ]
    assert fareline("query service_share_by_borough {data}") == 0
    capsys.readouterr()
    assert (
        fareline(
            f"sql 'SELECT pickup_zone FROM {warehouse.table_name('dim_fhv_trips')}' {{namespace}}"
        )
        == 0
    )
    assert "Velmora Airport" in capsys.readouterr().out


def test_revenue_builds_after_backfill_with_mixed_case_column_names(
    fareline, inbox, warehouse
):
    def publish_month(yyyy_mm):
        inbox.publish(
            YELLOW,
            yyyy_mm,
            trip(f"{yyyy_mm}-05", VendorID=1),
            vendorid=None,
            VendorID=pa.int64(),
        )

    publish_month("2019-01")
    assert fareline("backfill {source} {raw}") == 1
    publish_month("2020-01")
    assert fareline("revenue {namespace} {source} {zones} {raw}") == 1
    assert collect_sorted(
        warehouse.read("quarterly_revenue_yoy"), "year", "growth"
    ) == [(2019, None), (2020, 0.0)]


def test_csv_commands_exit_nonzero_on_rejected_files(fareline, inbox, warehouse):
    inbox.publish_csv("good.csv.gz", make_csv_line())
    # The second data line is deliberately malformed.
    inbox.publish_csv("bad.csv.gz", make_csv_line(), "junk")
    assert fareline("load-csv {namespace} {source} {zones} --trip-table whole") == 1
    assert (
        fareline(
            "quarantine-csv {namespace} {source} --trip-table lines --quarantine-table bad"
        )
        == 0
    )
    assert (
        fareline(
            "convert-csv {namespace} {source} {raw} --trip-table converted --schema inferred"
        )
        == 1
    )
    assert [
        warehouse.read(name).count() for name in ("whole", "lines", "converted")
    ] == [1, 2, 1]
    assert (
        fareline("append-csv {namespace} {source}/good.csv.gz --trip-table whole") == 0
    )
    assert warehouse.read("whole").count() == 2
    assert collect_sorted(warehouse.read("bad")) == [
        ("bad.csv.gz", 3, "field_count", "junk")
    ]


def test_source_without_valid_files_leaves_existing_tables_unchanged(
    fareline, spark, inbox, warehouse
):
    for name in ("trips", YELLOW.table):
        warehouse.replace_table(name, spark.range(2))
    csv_commands = ("load-csv {zones}", "convert-csv {raw}")
    for command in (*csv_commands, "load-parquet"):
        assert fareline(command + " {namespace} {source} --trip-table trips") == 1
    assert fareline("load-sources {namespace} {raw}") == 1
    # The line is deliberately malformed.
    inbox.publish_csv("bad.csv.gz", "junk")
    for command in csv_commands:
        assert fareline(command + " {namespace} {source} --trip-table trips") == 1
    assert warehouse.read("trips").count() == warehouse.read(YELLOW.table).count() == 2


def test_tables_are_created_once_and_queried_without_writes(
    fareline, spark, inbox, warehouse, tmp_path
):
    inbox.publish(
        YELLOW,
        "2024-03",
        trip("2024-03-02", fare_amount=-0.0),
        trip("2024-03-20", vendorid=2),
    )
    assert fareline("create-tables {namespace} {source} --trip-table recent") == 0
    mtimes = get_parquet_mtimes(tmp_path / "warehouse")
    assert (
        fareline(
            "{save} ask {namespace} --trip-table recent_by_dropoff --since 2024-03-01 --until 2024-03-15"
        )
        == 0
    )
    expected = {
        "records": 2,
        "pickup_locations": 1,
        "zero_fares": 1,
        "vendor_in_range": 1,
    }
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/saved")) == sorted(
        expected.items()
    )
    assert collect_sorted(
        vendors_in_dropoff_range(
            spark, warehouse.location, warehouse, "recent_by_dropoff"
        )
    ) == [(1,)]
    assert get_parquet_mtimes(tmp_path / "warehouse") == mtimes


def test_stream_exits_nonzero_only_for_files_rejected_in_current_run(fareline, inbox):
    inbox.publish(YELLOW, "2019-01", trip(None), vendorid=None)
    assert [fareline("stream-files {source} {output}") for _ in range(2)] == [1, 0]


@pytest.mark.parametrize(
    "job", ["files", "editions", "facts {zones}", "tips {zones}", "revenue", "sessions"]
)
def test_streams_terminate_when_no_files_are_pending(fareline, job):
    assert fareline(f"stream-{job} {{source}} {{output}} --files-per-batch 2") == 0


def test_rejects_unknown_query(fareline):
    with pytest.raises(SystemExit):
        fareline("query no_such_report {data}")
