"""Ingest files arriving in a directory with a configurable trigger. Files must appear atomically.

The stream carries only the paths of new files. Each micro-batch reads its files with their own schemas and
conforms them to the feed's schema, so schema drift or a corrupt file never blocks the stream.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.concurrency import run_concurrently
from fareline.errors import SPARK_ERRORS, get_file_error_message
from fareline.feeds import FILE_MONTH, ISSUE_NO, Feed
from fareline.operators.combine import union_all
from fareline.operators.conform import conform_to_schema, lossy_cast_conditions
from fareline.sources.files import FileSystemClient, literal_pattern
from fareline.sources.monthly_files import (
    parse_edition_name,
    file_pattern,
    scan_files,
    with_edition,
)
from fareline.sources.scratch import create_empty_df, create_small_df, stored

log = logging.getLogger(__name__)

# A pickup is on time from DAYS_EARLY days before its file's month to DAYS_LATE days after it.
DAYS_EARLY, DAYS_LATE = 3, 1

_REJECTED_FILES_SCHEMA = "file_name string, reason string"

BatchWriter = Callable[[Mapping[Feed, DataFrame], int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a file stream.

    By default the stream processes all available files and stops. With ``poll_every``, such as ``"5 minutes"``,
    it keeps polling. ``files_per_batch`` splits a backlog into several batches, oldest files first.
    A stream that merges into a table compacts it after ``compact_every`` batches.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None
    compact_every: int = 16


AVAILABLE_NOW = TriggerConfig()


def run_file_stream(
    spark: SparkSession,
    job_name: str,
    feeds: Sequence[Feed],
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig,
    write_batch: BatchWriter,
    reissues: bool = False,
) -> None:
    """Call ``write_batch`` with each batch's DataFrames by feed and its batch ID. Interrupted batches are replayed.

    The DataFrames follow ``arrival_schema``. Corrected editions contain their entire month and would
    duplicate it, so they are included only if ``reissues`` is set. See also ``read_rejected_files``.
    """

    def process_files(paths: Sequence[str], batch_id: int, full_scan: bool) -> None:
        dfs_by_feed, rejections = {}, {}
        for feed in feeds:
            dfs_by_feed[feed], feed_rejections = _read_and_conform(
                spark, feed, paths, full_scan
            )
            rejections |= feed_rejections
        if rejections:
            log.warning("%s refused %s", job_name, rejections)
            rejections_df = create_small_df(
                spark, rejections.items(), _REJECTED_FILES_SCHEMA
            ).coalesce(1)
            stored(
                rejections_df,
                f"{output_dir}/refused_files/job={job_name}/batch_no={batch_id}",
            )
        write_batch(dfs_by_feed, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [path for (path,) in batch_df.collect()]
        try:
            process_files(paths, batch_id, full_scan=False)
        except SPARK_ERRORS as error:
            if not get_file_error_message(error):
                raise
            process_files(paths, batch_id, full_scan=True)

    # By default Spark silently skips files modified more than a week before the newest file.
    reader = spark.readStream.format("binaryFile").option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    file_reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    paths_df = file_reader.load(file_pattern(feeds, source_dir, reissues)).select(
        "path"
    )
    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    writer = paths_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{job_name}"
    ).trigger(**trigger)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def arrival_schema(feed: Feed) -> StructType:
    """Return the schema of a feed's streamed rows, regardless of the schemas of its source files."""
    return StructType([*feed.published_schema, FILE_MONTH, ISSUE_NO])


def read_rejected_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files rejected for being unreadable, lacking a sender or pickup column, or needing a lossy cast.

    A stream processes each path once, so a repaired file must arrive as a new part file or edition.
    """
    path = f"{output_dir}/refused_files"
    schema_ddl = f"{_REJECTED_FILES_SCHEMA}, job string, batch_no bigint"
    if not FileSystemClient(spark).exists(path):
        return create_small_df(spark, [], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def is_on_time(pickup_column: str) -> Column:
    """Build a predicate for whether the pickup time is within tolerance of ``file_month``; false if it is null."""
    earliest_month, latest_month = (
        f"trunc(to_date({pickup_column}) + {days}, 'month')"
        for days in (-DAYS_LATE, DAYS_EARLY)
    )
    return F.expr(f"coalesce(file_month IN ({earliest_month}, {latest_month}), false)")


def _read_and_conform(
    spark: SparkSession, feed: Feed, paths: Sequence[str], full_scan: bool
) -> tuple[DataFrame, dict[str, str]]:
    """Return the conformed rows of the feed's valid files in ``paths``, and a reason for each rejected file.

    Corrupt data in a file with a valid Parquet footer is detected only with ``full_scan``.
    """
    paths_by_edition = defaultdict(list)
    for path in paths:
        if name := parse_edition_name(feed, path):
            paths_by_edition[name].append(path)
    paths_by_schema = defaultdict(list)
    rejections = {}
    results = run_concurrently(
        spark,
        lambda part_paths: _validate_file_schema(spark, feed, part_paths, full_scan),
        paths_by_edition.values(),
    )
    for name, result in zip(paths_by_edition, results, strict=True):
        if isinstance(result, StructType):
            paths_by_schema[result] += paths_by_edition[name]
        else:
            rejections[name] = result
    raw_dfs = [
        scan_files(spark, feed, schema, schema_paths)
        for schema, schema_paths in paths_by_schema.items()
    ]
    conformed_dfs = [
        with_edition(conform_to_schema(df, feed.published_schema)) for df in raw_dfs
    ]
    return (
        union_all(conformed_dfs or [create_empty_df(spark, arrival_schema(feed))]),
        rejections,
    )


def _validate_file_schema(
    spark: SparkSession, feed: Feed, part_paths: Sequence[str], full_scan: bool
) -> StructType | str:
    try:
        raw_df = spark.read.option("mergeSchema", True).parquet(
            *map(literal_pattern, part_paths)
        )
        if full_scan:
            raw_df.write.format("noop").mode("overwrite").save()
        if (file_schema := raw_df.schema) == feed.published_schema:
            return file_schema
        df = scan_files(spark, feed, file_schema, part_paths)
        if missing_keys := feed.lacking_keys(df.columns):
            return f"no column {', '.join(missing_keys)}"
        lossy_conditions = lossy_cast_conditions(df.schema, feed.published_schema)
        lossy_flags = (
            df.selectExpr(
                *[f"bool_or({condition})" for condition in lossy_conditions.values()]
            ).first()
            if lossy_conditions
            else ()
        )
    except SPARK_ERRORS as error:
        if reason := get_file_error_message(error):
            return reason
        raise
    lossy_columns = [
        name
        for name, is_lossy in zip(lossy_conditions, lossy_flags, strict=True)
        if is_lossy
    ]
    return (
        f"a cast would change {', '.join(lossy_columns)}"
        if lossy_columns
        else file_schema
    )
