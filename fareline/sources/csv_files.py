"""Read plain and gzipped CSV files as text lines with source file and position metadata."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.errors import SPARK_ERRORS, get_file_error_message
from fareline.sources.files import FileEntry, FileSystemClient, literal_pattern
from fareline.sources.scratch import TABLE_OPTIONS, create_small_df, stored

SPLIT_KEY = ["path", "split_start"]
# Gzip is not splittable, so one task reads the whole file. Cap output file size so later stages run in parallel.
_LINES_PER_OUTPUT_FILE = 500_000


def list_csv_files(spark: SparkSession, source: str) -> list[FileEntry]:
    """List the files at ``source``, which may be a file path, a glob pattern or a directory.

    A large file may itself be a directory of part files, which are read in name order.
    """
    fs = FileSystemClient(spark)
    if fs.is_folder(source) and not source.endswith((".csv", ".csv.gz")):
        return fs.matching(f"{literal_pattern(source)}/*")
    matches = fs.matching(source)
    if not matches:
        raise FileNotFoundError(f"nothing matches {source}")
    if len({entry.name for entry in matches}) < len(matches):
        raise ValueError(f"{source} matches several files of the same name")
    return matches


def find_unreadable_files(
    spark: SparkSession, files: Sequence[FileEntry]
) -> dict[FileEntry, str]:
    """Map each file that cannot be fully read, such as a truncated archive, to its error message."""

    def get_read_error(entry: FileEntry) -> str | None:
        try:
            read_lines_with_positions(spark, [entry]).count()
        except SPARK_ERRORS as error:
            if message := get_file_error_message(error):
                return message
            raise
        return None

    return {
        entry: error
        for entry, error in zip(
            files, run_concurrently(spark, get_read_error, files), strict=True
        )
        if error
    }


def read_lines_with_positions(
    spark: SparkSession, files: Sequence[FileEntry]
) -> DataFrame:
    """Read each ``line_text`` with its ``path``, input split offset and sequential ``position`` within the split.

    Positions are unique, but nondeterministic until the rows are materialized.
    """
    if not files:
        return create_small_df(
            spark,
            [],
            "path string, split_start bigint, position bigint, line_text string",
        )
    return spark.read.text(
        [literal_pattern(entry.path) for entry in files], recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def materialize_with_splits(
    lines: DataFrame, files: Sequence[FileEntry], work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the lines and positions from one file listing, and return them with their split metadata.

    Each split has a ``file_name``, a ``first_position`` and a ``shift`` offset that converts a position to a
    line number. The offset comes from the line counts of preceding splits, which avoids sorting the lines.
    """
    lines = stored(
        lines,
        f"{work_dir}/lines",
        maxRecordsPerFile=_LINES_PER_OUTPUT_FILE,
        **TABLE_OPTIONS,
    )
    path_depth = len(re.split("/+", files[0].path)) if files else 1
    file_name = F.expr(
        f"url_decode(replace(element_at(split(path, '/+'), {path_depth}), '+', '%2B'))"
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*SPLIT_KEY)
    ) - F.col("lines")
    splits = (
        lines.groupBy(*SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumn("file_name", file_name)
        .select(
            *SPLIT_KEY,
            "file_name",
            "first_position",
            (lines_before + 1 - F.col("first_position")).alias("shift"),
        )
    )
    return lines, stored(splits, f"{work_dir}/splits")


def read_numbered_lines(
    spark: SparkSession, files: Sequence[FileEntry], work_dir: str
) -> DataFrame:
    """Stage one file listing in ``work_dir`` and return each line's ``file_name``, ``line_no`` and ``line_text``."""
    lines, splits = materialize_with_splits(
        read_lines_with_positions(spark, files), files, work_dir
    )
    return lines.join(splits, SPLIT_KEY).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )
