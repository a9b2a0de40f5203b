"""Run a Fareline job. The exit code is 1 if any file or model needs attention."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fareline.errors import ReconciliationError
from fareline.feeds import CAB_FEEDS, FEEDS, YELLOW, ZONES_TABLE, Feed
from fareline.ingest import csv_loads, monthly
from fareline.ingest.backfill import backfill
from fareline.ingest.history import TripHistory
from fareline.ingest.source_tables import load_parquet_table, load_source_tables
from fareline.ingest.zones import land_zone_file, load_zones, read_zone_file
from fareline.named_queries import discover_queries
from fareline.plans import layouts
from fareline.plans.build import (
    BuildFailed,
    build_models,
    define_views,
    run_revenue_pipeline,
)
from fareline.plans.incremental import FactStore, compact_facts
from fareline.sources.csv_files import list_csv_files, read_numbered_lines
from fareline.sources.csv_lines import YELLOW_CSV_SCHEMA
from fareline.sources.scratch import scratch_folder
from fareline.sources.warehouse import Warehouse
from fareline.streaming import facts, landing, sessions, totals
from fareline.streaming.arrivals import TriggerConfig, read_rejected_files

Outcomes = Sequence[monthly.Landing | csv_loads.FileLoadResult]
Command = Callable[[SparkSession, Namespace], DataFrame | Outcomes | None]

_FEEDS = {feed.name: feed for feed in FEEDS}
_CSV_SCHEMAS = {feed.name: feed.schema for feed in FEEDS} | {
    YELLOW.name: YELLOW_CSV_SCHEMA,
    "inferred": None,
}


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_ARGUMENTS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "SQL over the namespace's tables and views"},
    "--feed": {"choices": _FEEDS, "default": YELLOW.name},
    "--spelled": {
        "nargs": "+",
        "default": (),
        "help": "further columns that the files capitalise, as Airport_fee",
    },
    "--charges": {
        "nargs": "+",
        "default": (),
        "help": "amounts that the table is to gain as columns",
    },
    "--delivery": {
        "required": True,
        "help": "name under which the rows are kept, and later replaced",
    },
    "--csv": {
        "action": "store_true",
        "help": "the files are CSV rather than monthly Parquet files",
    },
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first dropoff time of the range",
    },
    "--until": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "last one; a date means its midnight",
    },
    "--first": {"type": _parse_month, "help": "first month, as yyyy-mm"},
    "--last": {"type": _parse_month, "help": "last month, as yyyy-mm"},
    "--source": {
        "required": True,
        "help": "folder of published files; for CSV also a file or glob pattern",
    },
    "--zone-file": {"required": True, "help": "CSV file of the zone lookup"},
    "--raw": {"required": True, "help": "raw folder"},
    "--data": {"required": True, "help": "folder of source tables"},
    "--output": {"required": True, "help": "folder for the job's tables and progress"},
    "--namespace": {"required": True},
    "--location": {
        "help": "folder of the namespace, if the catalog does not know it yet"
    },
    "--schema": {
        "choices": _CSV_SCHEMAS,
        "default": YELLOW.name,
        "help": "columns of the CSV files",
    },
    "--trip-table": {"required": True},
    "--zone-table": {"default": ZONES_TABLE},
    "--quarantine-table": {"required": True},
    "--select": {"nargs": "+", "default": (), "help": "models to build instead of all"},
    "--only": {
        "action": "store_true",
        "help": "take the tables that the selected models read as they are",
    },
    "--test-run": {
        "action": "store_true",
        "help": "build <model>_test from a hundred green and yellow rows each",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards fold all merges into one plain table",
    },
    "--files-per-batch": {"type": int},
    "--poll-every": {"help": "keep watching, for example every '5 minutes'"},
}
_FEED_ARGS = ("--feed", "--spelled")
_WAREHOUSE_ARGS = ("--namespace", "--location")
_CSV_LOAD_ARGS = (*_WAREHOUSE_ARGS, "--source", "--schema", "--trip-table")
_STREAM_ARGS = ("--source", "--output", "--files-per-batch", "--poll-every")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit code, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareline").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false"} | dict(
        setting.split("=", 1) for setting in args.conf
    )
    spark = (
        spark
        or SparkSession.builder.appName(f"fareline {args.command}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        result = args.run(spark, args)
    except (BuildFailed, ReconciliationError, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        return int(any(outcome.needs_attention for outcome in result or ()))
    _save_or_show(result, args)
    return 0


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fareline", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _feed(args: Namespace) -> Feed:
    return _FEEDS[args.feed].spelled(*args.spelled)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location)


def _run_streaming_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    args: Namespace,
    **kwargs: object,
) -> DataFrame:
    rejected_before = read_rejected_files(spark, args.output).count()
    trigger_config = TriggerConfig(args.files_per_batch, args.poll_every)
    result_df = job(
        spark,
        source_dir=args.source,
        output_dir=args.output,
        pace=trigger_config,
        **kwargs,
    )
    if rejected := read_rejected_files(spark, args.output).count() - rejected_before:
        raise ReconciliationError(
            f"all files were taken but {rejected}, which are listed in {args.output}/refused_files"
        )
    return result_df


@_register_command("check-files", *_FEED_ARGS, "--source")
def _check_files(spark: SparkSession, args: Namespace) -> Outcomes:
    """Do a dry run of ingestion and report what would be dropped, filled in or rejected."""
    return monthly.check_files(spark, _feed(args), args.source)


@_register_command("ingest", *_FEED_ARGS, "--source", "--raw", "--first", "--last")
def _ingest(spark: SparkSession, args: Namespace) -> Outcomes:
    """Ingest a range of a feed's monthly files into the raw layer."""
    return monthly.ingest_months(
        spark, _feed(args), args.source, args.raw, args.first, args.last
    )


@_register_command("ingest-new", *_FEED_ARGS, "--source", "--raw")
def _ingest_new(spark: SparkSession, args: Namespace) -> Outcomes:
    """Incrementally ingest new months and corrected file versions into the raw layer."""
    return monthly.ingest_new_editions(spark, _feed(args), args.source, args.raw)


@_register_command("backfill", "--spelled", "--source", "--raw")
def _backfill(spark: SparkSession, args: Namespace) -> Outcomes:
    """Backfill all feeds, resuming where the previous run stopped."""
    return backfill(
        spark, args.source, args.raw, [feed.spelled(*args.spelled) for feed in FEEDS]
    )


@_register_command("count-values", "--feed", "--raw")
def _count_values(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the values in each declared column for each ingested month."""
    return monthly.value_counts(spark, _FEEDS[args.feed], args.raw).orderBy(
        "file_month", "column_name"
    )


@_register_command("load-zones", *_WAREHOUSE_ARGS, "--zone-file", "--raw")
def _load_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the zone file and overwrite the lookup table with it."""
    return load_zones(
        _get_warehouse(spark, args), land_zone_file(spark, args.zone_file, args.raw)
    )


@_register_command("load-sources", *_WAREHOUSE_ARGS, "--raw")
def _load_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the three source tables from the raw layer."""
    return load_source_tables(_get_warehouse(spark, args), args.raw).orderBy(
        "feed", "file_month"
    )


@_register_command("load-parquet", *_WAREHOUSE_ARGS, "--source", "--trip-table")
def _load_parquet(spark: SparkSession, args: Namespace) -> None:
    """Atomically replace a table with the Parquet files in a directory."""
    load_parquet_table(_get_warehouse(spark, args), args.source, args.trip_table)


@_register_command(
    "load-history",
    *_FEED_ARGS,
    "--source",
    "--output",
    "--delivery",
    "--charges",
    "--csv",
)
def _load_history(spark: SparkSession, args: Namespace) -> Outcomes:
    """Add or replace a delivery of Parquet or CSV files in the trip history table."""
    history = TripHistory(spark, args.output, _FEEDS[args.feed])
    if args.csv:
        return history.load_csv(args.delivery, args.source, _CSV_SCHEMAS[args.feed])
    return history.load_parquet(args.delivery, args.source, args.spelled, args.charges)


@_register_command("load-csv", *_CSV_LOAD_ARGS, "--zone-file", "--zone-table")
def _load_csv(spark: SparkSession, args: Namespace) -> Outcomes:
    """Overwrite a trip table and a zone table from CSV files."""
    warehouse = _get_warehouse(spark, args)
    schema = _CSV_SCHEMAS[args.schema]
    return csv_loads.load_csv_tables(
        warehouse, args.source, args.trip_table, args.zone_file, args.zone_table, schema
    )


@_register_command("append-csv", *_WAREHOUSE_ARGS, "--source", "--trip-table")
def _append_csv(spark: SparkSession, args: Namespace) -> Outcomes:
    """Append CSV files to an existing trip table."""
    return csv_loads.append_csv_files(
        _get_warehouse(spark, args), args.source, args.trip_table
    )


@_register_command("convert-csv", *_CSV_LOAD_ARGS, "--raw")
def _convert_csv(spark: SparkSession, args: Namespace) -> Outcomes:
    """Convert gzipped CSV files to Parquet in the raw layer and overwrite a table from them."""
    warehouse = _get_warehouse(spark, args)
    schema = _CSV_SCHEMAS[args.schema]
    return csv_loads.convert_gzipped_csv(
        warehouse, args.source, args.raw, args.trip_table, schema
    )


@_register_command("quarantine-csv", *_CSV_LOAD_ARGS, "--quarantine-table")
def _quarantine_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load valid CSV lines and quarantine malformed ones."""
    warehouse = _get_warehouse(spark, args)
    schema = _CSV_SCHEMAS[args.schema]
    with scratch_folder(spark, "csv-lines") as scratch_dir:
        lines = read_numbered_lines(
            spark, list_csv_files(spark, args.source), scratch_dir
        )
        return csv_loads.quarantine_bad_lines(
            warehouse, lines, args.trip_table, args.quarantine_table, schema
        )


@_register_command(
    "create-tables", *_WAREHOUSE_ARGS, "--feed", "--source", "--trip-table"
)
def _create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create external, managed and date-partitioned tables from the Parquet files in a directory."""
    layouts.create_layouts(
        _get_warehouse(spark, args),
        f"{args.source}/*.parquet",
        args.trip_table,
        _FEEDS[args.feed],
    )


@_register_command(
    "ask", *_WAREHOUSE_ARGS, "--feed", "--trip-table", "--since", "--until"
)
def _summarize_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count a table's records, pickup locations and zero fares, and list the vendors in a dropoff time range."""
    return layouts.run_standard_queries(
        _get_warehouse(spark, args),
        args.trip_table,
        args.since,
        args.until,
        _FEEDS[args.feed],
    )


@_register_command("build", *_WAREHOUSE_ARGS, "--select", "--only", "--test-run")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the staging, core and serving models from the source tables."""
    build_models(
        _get_warehouse(spark, args),
        args.select,
        upstream=not args.only,
        test_run=args.test_run,
    )


@_register_command(
    "revenue", *_WAREHOUSE_ARGS, "--spelled", "--source", "--zone-file", "--raw"
)
def _run_revenue_pipeline(spark: SparkSession, args: Namespace) -> Outcomes:
    """Run the end-to-end pipeline from cab source files to the quarterly revenue report."""
    report_df, results = run_revenue_pipeline(
        _get_warehouse(spark, args), args.source, args.zone_file, args.raw, args.spelled
    )
    _save_or_show(report_df, args)
    return results


@_register_command("refresh-facts", *_WAREHOUSE_ARGS, "--output", "--compact")
def _refresh_facts(spark: SparkSession, args: Namespace) -> None:
    """Merge new and corrected months from the source tables into the fact table."""
    warehouse = _get_warehouse(spark, args)
    store = FactStore(args.output, warehouse.read(ZONES_TABLE))
    store.refresh({feed: warehouse.read(feed.table) for feed in CAB_FEEDS})
    if args.compact:
        store.table.compact()


@_register_command("compact-facts", "--output")
def _compact_facts(spark: SparkSession, args: Namespace) -> None:
    """Compact a fact table's incremental merges into plain Parquet."""
    compact_facts(spark, args.output)


@_register_command("stream-files", *_FEED_ARGS, *_STREAM_ARGS)
def _stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest each incoming monthly file exactly once."""
    return _run_streaming_job(
        landing.land_arriving_files, spark, args, feed=_feed(args)
    )


@_register_command("stream-editions", *_FEED_ARGS, *_STREAM_ARGS)
def _stream_latest_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each month to the latest file version received."""
    return _run_streaming_job(
        landing.keep_newest_editions, spark, args, feed=_feed(args)
    )


@_register_command("stream-facts", "--zone-file", *_STREAM_ARGS)
def _stream_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the trip fact table from incoming cab files."""
    return _run_streaming_job(
        facts.keep_facts_current,
        spark,
        args,
        zones=read_zone_file(spark, args.zone_file),
    )


@_register_command("stream-tips", "--zone-file", *_STREAM_ARGS)
def _stream_tips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update tip metrics per borough from incoming yellow cab files."""
    return _run_streaming_job(
        totals.keep_borough_tips,
        spark,
        args,
        zones=read_zone_file(spark, args.zone_file),
    )


@_register_command("stream-revenue", *_STREAM_ARGS)
def _stream_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate hourly revenue per pickup zone from incoming yellow cab files."""
    return _run_streaming_job(totals.keep_hourly_revenue, spark, args)


@_register_command("stream-sessions", *_STREAM_ARGS)
def _stream_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sessionize each base's activity from incoming for-hire files."""
    return _run_streaming_job(sessions.keep_base_sessions, spark, args)


@_register_command("query", "name", "--data")
def _run_named_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined model, report or audit by name."""
    return discover_queries()[args.name](spark, args.data)


@_register_command("sql", "statement", *_WAREHOUSE_ARGS)
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables and views of a namespace."""
    define_views(_get_warehouse(spark, args))
    return spark.sql(args.statement)
