"""Discover and read the monthly Parquet files that a feed publishes.

A month is published as ``<feed>_tripdata_<yyyy-mm>.parquet`` and corrected as
``<feed>_tripdata_<yyyy-mm>_issue<n>.parquet``. Either can be a single file or a directory of part files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.feeds import Feed
from fareline.sources.files import FileSystemClient, literal_pattern

_EDITION_PATTERN = "_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))(?:_issue([0-9]+))?[.]parquet"


@dataclass(frozen=True, order=True)
class MonthlyFile:
    """One published edition of a month's data. Issue numbers start at 1."""

    month: date
    issue_no: int
    path: str


def file_name(feed: Feed, month: date, issue_no: int = 1) -> str:
    """Return the published file name for a feed, month and issue."""
    issue_suffix = f"_issue{issue_no}" if issue_no > 1 else ""
    return (
        f"{feed.name}_tripdata_{month.year:04}-{month.month:02}{issue_suffix}.parquet"
    )


def file_pattern(
    feeds: Sequence[Feed], source_dir: str, include_reissues: bool = True
) -> str:
    """Build a glob pattern for all monthly files of the feeds, optionally including corrected editions."""
    issue_glob = "{,_issue[0-9]*}" if include_reissues else ""
    feed_names = ",".join(feed.name for feed in feeds)
    return f"{source_dir}/{{{feed_names}}}_tripdata_[0-9][0-9][0-9][0-9]-[01][0-9]{issue_glob}.parquet"


def parse_edition_name(feed: Feed, path: str) -> str | None:
    """Extract the feed's edition name from a file or part-file path, or return None if it does not match."""
    return next(
        (
            name
            for name in reversed(path.split("/"))
            if re.fullmatch(feed.name + _EDITION_PATTERN, name)
        ),
        None,
    )


def list_published_files(
    spark: SparkSession, feed: Feed, source_dir: str
) -> list[MonthlyFile]:
    """List the feed's editions in a directory, sorted by month and issue."""
    files = []
    for entry in FileSystemClient(spark).matching(file_pattern([feed], source_dir)):
        if match := re.fullmatch(feed.name + _EDITION_PATTERN, entry.name):
            files.append(
                MonthlyFile(
                    date.fromisoformat(f"{match[1]}-01"), int(match[2] or 1), entry.path
                )
            )
    return sorted(files)


def scan_files(
    spark: SparkSession, feed: Feed, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read files that share a schema, normalizing the feed's column name variants to the declared names."""
    df = spark.read.schema(schema).parquet(*map(literal_pattern, paths))
    return df.toDF(
        *[name.lower() if name in feed.spellings else name for name in df.columns]
    )


def with_edition(df: DataFrame, path_column: str = "_metadata.file_path") -> DataFrame:
    """Add ``file_month`` and ``issue_no`` columns parsed from each row's source file path."""
    edition_expr = (
        f"substring_index(substring_index({path_column}, '_tripdata_', -1), '.', 1)"
    )
    return df.selectExpr(
        "*",
        f"date(substring({edition_expr}, 1, 7)) AS file_month",
        f"int(coalesce(nullif(substring({edition_expr}, {len('yyyy-mm_issue') + 1}), ''), '1')) AS issue_no",
    )
