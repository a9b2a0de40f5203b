"""A Parquet table that is replaced atomically.

Writes alternate between two directories. A new version is written to the inactive one and committed with
a marker file, so the previous version stays readable throughout, including by the job that replaces it:

    <path>.versions/0/ and 1/
    <path>.versions/_finished/<n>
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.sources.files import FileSystemClient, literal_pattern
from fareline.sources.scratch import TABLE_OPTIONS

VERSIONS_SUFFIX = ".versions"


class Version(NamedTuple):
    """A fully written snapshot of a table."""

    folder: str
    schema: StructType
    partition_by: Sequence[str]


class VersionedTable:
    """Manages the versions of a table. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = f"{path}{VERSIONS_SUFFIX}"
        self._files = FileSystemClient(spark)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        if not (version_no := self._last_finished()):
            return None
        metadata = json.loads(
            self._files.read_text(f"{self._folder(version_no)}/_layout.json")
        )
        return Version(
            self._folder(version_no),
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
        )

    def write_next(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Stage a new version, invisible to readers until ``finish``. Overwrites the version before the current one."""
        version = Version(
            self._folder(self._last_finished() + 1),
            df.schema.toNullable(),
            list(partition_by),
        )
        df.write.mode("overwrite").options(**TABLE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(version.folder)
        metadata = {
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
        }
        self._files.write_text(f"{version.folder}/_layout.json", json.dumps(metadata))
        return version

    def finish(self) -> None:
        """Commit the staged version, making it the current one."""
        self._files.touch(f"{self._root}/_finished/{self._last_finished() + 1}")

    def _folder(self, version_no: int) -> str:
        return f"{self._root}/{version_no % 2}"

    def _last_finished(self) -> int:
        markers = self._files.matching(f"{literal_pattern(self._root)}/_finished/*")
        return max((int(marker.name) for marker in markers), default=0)
