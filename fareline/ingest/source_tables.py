"""Load Parquet files into tables, mainly from the raw folder into the source tables that the models read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.errors import require_equal
from fareline.feeds import FEEDS, Feed
from fareline.ingest.monthly import raw_table
from fareline.operators.combine import union_all
from fareline.sources.files import FileSystemClient, literal_pattern
from fareline.sources.warehouse import Warehouse


def load_source_tables(
    warehouse: Warehouse, raw_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Replace each feed's table with its landed data, and validate monthly row counts against the raw files.

    Returns the row count and the first and last pickup per feed and month. A table is left unchanged
    if its load fails, and a non-empty table is never replaced with an empty one.
    """

    def load_feed(feed: Feed) -> DataFrame:
        raw_trips = raw_table(warehouse.spark, feed, raw_dir).read()
        expected = _count_rows_by_month(raw_trips)
        if (
            not expected
            and warehouse.exists(feed.table)
            and not warehouse.read(feed.table).isEmpty()
        ):
            raise FileNotFoundError(
                f"{raw_dir} has no {feed.name} trips to replace {feed.table} with"
            )

        def validate_row_counts(written: DataFrame) -> None:
            require_equal(
                f"rows per month of {feed.table}",
                expected=expected,
                found=_count_rows_by_month(written),
            )

        table = warehouse.replace_table(
            feed.table, raw_trips, ["file_month"], validate_row_counts
        )
        return table.groupBy(F.lit(feed.name).alias("feed"), "file_month").agg(
            F.count("*").alias("row_count"),
            F.min(feed.pickup).alias("first_pickup"),
            F.max(feed.pickup).alias("last_pickup"),
        )

    return union_all(run_concurrently(warehouse.spark, load_feed, feeds))


def load_parquet_table(warehouse: Warehouse, source_dir: str, table: str) -> DataFrame:
    """Replace a table with a folder's Parquet files (all-or-nothing) and return it. Raises if there are no files."""
    escaped_dir = literal_pattern(source_dir)
    if not FileSystemClient(warehouse.spark).matching(f"{escaped_dir}/*"):
        raise FileNotFoundError(f"{source_dir} holds no files")
    df = warehouse.spark.read.parquet(escaped_dir)

    def validate_row_count(written: DataFrame) -> None:
        require_equal(
            f"rows loaded into {table}", expected=df.count(), found=written.count()
        )

    return warehouse.replace_table(table, df, check=validate_row_count)


def _count_rows_by_month(df: DataFrame) -> dict:
    return dict(df.groupBy("file_month").count().collect())
