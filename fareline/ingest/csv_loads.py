"""Load trips from CSV files, either all-or-nothing per file or line by line with malformed lines quarantined.

Fields are mapped to ``schema`` by position. If the schema is ``None``, it is inferred from all lines.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.errors import SPARK_ERRORS, get_file_error_message, require_equal
from fareline.feeds import YELLOW, Feed
from fareline.functions.numbers import sum_or_zero, to_amount
from fareline.ingest.zones import load_zones
from fareline.sources.csv_files import (
    SPLIT_KEY,
    list_csv_files,
    read_numbered_lines,
    read_lines_with_positions,
    materialize_with_splits,
    find_unreadable_files,
)
from fareline.sources.csv_lines import (
    YELLOW_CSV_SCHEMA,
    infer_schema,
    is_data_line,
    parse_lines,
)
from fareline.sources.files import FileEntry
from fareline.sources.scratch import scratch_folder, create_small_df, stored
from fareline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINE_METADATA_COLUMNS = ("line_no", "reason", "line_text")


class FileStatus(StrEnum):
    """The load status of a CSV file."""

    LOADED = "loaded"
    BAD_LINES = "bad_lines"
    UNREADABLE = "unreadable"
    WRONG_EXTENSION = "wrong_extension"


@dataclass(frozen=True)
class FileLoadResult:
    """The result of loading one CSV file."""

    file_name: str
    status: FileStatus
    rows: int = 0
    problem: str | None = None

    @property
    def needs_attention(self) -> bool:
        """Whether the file was rejected."""
        return self.status is not FileStatus.LOADED

    def __str__(self) -> str:
        return f"{self.file_name}: {self.status}, {self.problem or f'{self.rows} rows'}"


def load_csv_tables(
    warehouse: Warehouse,
    source: str,
    trip_table: str,
    zone_file: str,
    zone_table: str,
    schema: StructType | None = YELLOW_CSV_SCHEMA,
    allow_empty: bool = False,
) -> list[FileLoadResult]:
    """Replace a trip table from plain and gzipped CSV files, validate its row count, and replace the zone table.

    A file that is unreadable or has any malformed line is rejected entirely; the others still load. Unless
    ``allow_empty`` is set, a source with no files raises an error, and the tables are unchanged if no file loads.
    """
    spark = warehouse.spark
    with sound_files(spark, _list_source_files(spark, source, allow_empty), schema) as (
        trips,
        results,
    ):
        if allow_empty or not all(result.needs_attention for result in results):
            _replace_table_with_validation(
                warehouse, trip_table, trips.drop("file_name"), results
            )
            load_zones(warehouse, zone_file, zone_table)
    return log_load_results(results)


def append_csv_files(
    warehouse: Warehouse, source: str, trip_table: str
) -> list[FileLoadResult]:
    """Append CSV files to a table created by ``load_csv_tables``. Not idempotent: a rerun duplicates the rows."""
    spark = warehouse.spark
    table = warehouse.read(trip_table)
    initial_row_count = table.count()
    with sound_files(spark, list_csv_files(spark, source), table.schema) as (
        trips,
        results,
    ):
        table = warehouse.append_to_table(trip_table, trips)
    _validate_row_count(trip_table, results, found=table.count() - initial_row_count)
    return log_load_results(results)


def convert_gzipped_csv(
    warehouse: Warehouse,
    source: str,
    raw_dir: str,
    trip_table: str,
    schema: StructType | None = YELLOW_CSV_SCHEMA,
    allow_empty: bool = False,
) -> list[FileLoadResult]:
    """Convert ``.csv.gz`` files to typed Parquet in the raw folder, then overwrite a table from that Parquet.

    Files with other extensions are rejected; otherwise behaves like ``load_csv_tables``. Rows keep their ``file_name``.
    """
    spark = warehouse.spark
    gzipped_files, rejected_results = [], []
    for entry in _list_source_files(spark, source, allow_empty):
        if entry.name.endswith(".csv.gz"):
            gzipped_files.append(entry)
        else:
            rejected_results.append(
                FileLoadResult(
                    entry.name,
                    FileStatus.WRONG_EXTENSION,
                    problem="the name does not end in .csv.gz",
                )
            )
    with sound_files(spark, gzipped_files, schema) as (trips, results):
        if allow_empty or not all(result.needs_attention for result in results):
            converted = stored(
                trips, f"{raw_dir}/converted/{warehouse.table_name(trip_table)}"
            )
            _replace_table_with_validation(warehouse, trip_table, converted, results)
    return log_load_results(rejected_results + results)


def summarize_load(table: DataFrame, results: Sequence[FileLoadResult]) -> DataFrame:
    """Return one row with the load's file and row counts, and the table's total rows and revenue after the load."""
    files_failed = sum(result.needs_attention for result in results)
    rows_added = sum(result.rows for result in results)
    load_metrics = {
        "files_loaded": len(results) - files_failed,
        "files_failed": files_failed,
        "rows_added": rows_added,
    }
    return table.select(
        *[
            F.lit(value).cast("bigint").alias(name)
            for name, value in load_metrics.items()
        ],
        F.count("*").alias("table_rows"),
        sum_or_zero(to_amount("total_amount")).alias("table_total"),
    )


def build_conversion_report(
    table: DataFrame, results: Sequence[FileLoadResult], feed: Feed = YELLOW
) -> DataFrame:
    """Return each file's conversion status, with its row count, pickup time range and revenue in the table."""
    statuses = [(result.file_name, result.status.value) for result in results]
    files = create_small_df(
        table.sparkSession, statuses, "file_name string, status string"
    )
    file_stats = table.groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"),
        F.min(feed.pickup).alias("first_pickup"),
        F.max(feed.pickup).alias("last_pickup"),
        F.sum(to_amount("total_amount")).alias("total_amount"),
    )
    return files.join(file_stats, "file_name", "left").fillna({"rows_loaded": 0})


def quarantine_bad_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    trip_table: str,
    quarantine_table: str,
    schema: StructType | None = YELLOW_CSV_SCHEMA,
) -> DataFrame:
    """Load valid numbered lines into a trip table, quarantine the malformed ones, and return the quarantine table."""
    with scratch_folder(warehouse.spark, "csv") as scratch_dir:
        parsed = stored(
            _parse_lines(lines.filter(is_data_line()), schema or infer_schema(lines)),
            f"{scratch_dir}/parsed",
        )
        trips = warehouse.replace_table(
            trip_table,
            parsed.filter("reason IS NULL").drop("file_name", *_LINE_METADATA_COLUMNS),
        )
        malformed_lines = parsed.filter("reason IS NOT NULL").select(
            "file_name", *_LINE_METADATA_COLUMNS
        )
        quarantine = warehouse.replace_table(quarantine_table, malformed_lines)
    total, skipped = lines.agg(F.count("*"), F.count_if(~is_data_line())).first()
    require_equal(
        "loaded, bad and skipped lines",
        expected=total,
        found=trips.count() + quarantine.count() + skipped,
    )
    return quarantine


@contextmanager
def sound_files(
    spark: SparkSession, files: Sequence[FileEntry], schema: StructType | None
) -> Iterator[tuple[DataFrame, list[FileLoadResult]]]:
    """Yield the typed rows of fully valid files (readable only inside the context) and each file's load result.

    All files are parsed in one job. They are checked individually only if that job fails with a file error.
    """
    with scratch_folder(spark, "csv") as scratch_dir:
        try:
            trips, results = _parse_files(spark, files, schema, scratch_dir)
        except SPARK_ERRORS as error:
            if not get_file_error_message(error):
                raise
            unreadable = find_unreadable_files(spark, files)
            readable = [entry for entry in files if entry not in unreadable]
            trips, results = _parse_files(
                spark, readable, schema, f"{scratch_dir}/again"
            )
            results += [
                FileLoadResult(entry.name, FileStatus.UNREADABLE, problem=reason)
                for entry, reason in unreadable.items()
            ]
        yield trips, results


def log_load_results(results: list[FileLoadResult]) -> list[FileLoadResult]:
    """Log the load results and return them sorted by file name."""
    for result in results:
        log.log(
            logging.WARNING if result.needs_attention else logging.INFO, "%s", result
        )
    return sorted(results, key=lambda result: result.file_name)


def _parse_files(
    spark: SparkSession,
    files: Sequence[FileEntry],
    schema: StructType | None,
    scratch_dir: str,
) -> tuple[DataFrame, list[FileLoadResult]]:
    """Parse lines on read and materialize the typed rows once. Only each split's first errors get line numbers."""
    if schema is None:
        schema = (
            infer_schema(read_numbered_lines(spark, files, f"{scratch_dir}/untyped"))
            if files
            else StructType()
        )
    parsed, splits = materialize_with_splits(
        _parse_lines(read_lines_with_positions(spark, files), schema),
        files,
        scratch_dir,
    )
    headers = splits.filter("first_position + shift = 1").selectExpr(
        "first_position AS position"
    )
    data_lines = parsed.filter("line_text IS DISTINCT FROM ''").join(
        headers, "position", "anti"
    )
    counts_by_reason = (
        data_lines.groupBy(*SPLIT_KEY, "reason")
        .agg(F.count("*").alias("lines"), F.min("position").alias("position"))
        .join(splits, SPLIT_KEY)
        .groupBy("file_name", "reason")
        .agg(
            F.sum("lines").alias("lines"), F.expr("min(position + shift) AS first_line")
        )
    )
    counts_by_file: dict[str, list[Row]] = {entry.name: [] for entry in files}
    for row in counts_by_reason.collect():
        counts_by_file[row.file_name].append(row)
    results = [
        _build_load_result(name, line_counts)
        for name, line_counts in counts_by_file.items()
    ]
    rejected_files = [result.file_name for result in results if result.needs_attention]
    valid_rows = data_lines.join(
        splits.filter(~F.col("file_name").isin(rejected_files)), SPLIT_KEY
    )
    return valid_rows.select("file_name", *schema.names), results


def _list_source_files(
    spark: SparkSession, source: str, allow_empty: bool
) -> list[FileEntry]:
    files = list_csv_files(spark, source)
    if not files and not allow_empty:
        raise FileNotFoundError(f"{source} holds no files")
    return files


def _replace_table_with_validation(
    warehouse: Warehouse,
    table: str,
    trips: DataFrame,
    results: Sequence[FileLoadResult],
) -> None:
    warehouse.replace_table(
        table,
        trips,
        check=lambda written: _validate_row_count(table, results, written.count()),
    )


def _build_load_result(file_name: str, line_counts: Sequence[Row]) -> FileLoadResult:
    errors = sorted(
        (row for row in line_counts if row.reason), key=lambda row: row.first_line
    )
    if not errors:
        return FileLoadResult(
            file_name, FileStatus.LOADED, sum(row.lines for row in line_counts)
        )
    message = "; ".join(
        f"{error.lines} with a bad {error.reason}, from line {error.first_line}"
        for error in errors
    )
    return FileLoadResult(file_name, FileStatus.BAD_LINES, problem=message)


def _validate_row_count(
    table: str, results: Sequence[FileLoadResult], found: int
) -> None:
    require_equal(
        f"rows loaded into {table}",
        expected=sum(result.rows for result in results),
        found=found,
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines, keeping the raw text only for malformed and empty ones."""
    is_valid_line = "reason IS NULL AND line_text != ''"
    return parse_lines(lines, schema).withColumn(
        "line_text", F.expr(f"if({is_valid_line}, NULL, line_text)")
    )
