"""A persistent ledger of the monthly files that a job has processed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.files import FileSystemClient
from fareline.sources.scratch import new_scratch_path, create_small_df

_LEDGER_SCHEMA = "feed string, file_month date, issue_no int, run_no int"

FeedMonth = tuple[str, date]


class MonthLedger:
    """A Parquet table with one row per feed, month and issue, appended only after the month's data is committed.

    Opening the ledger starts a new run, numbered one higher than the last recorded run.
    ``finished`` maps each feed and month to its most recently recorded issue number.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        entries = sorted(self.read().collect(), key=lambda entry: entry.run_no)
        self.finished: dict[FeedMonth, int] = {
            (entry.feed, entry.file_month): entry.issue_no for entry in entries
        }
        self.run_no = 1 + max((entry.run_no for entry in entries), default=0)

    def read(self) -> DataFrame:
        """Return the processed months, each with the run that processed it."""
        if not FileSystemClient(self.spark).exists(self.path):
            return create_small_df(self.spark, [], _LEDGER_SCHEMA)
        return (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def record(self, issues: Mapping[FeedMonth, int]) -> None:
        """Atomically mark the given issues as processed by writing a single file to a new directory."""
        if issues:
            entries_df = create_small_df(
                self.spark,
                [(*key, issues[key], self.run_no) for key in sorted(issues)],
                _LEDGER_SCHEMA,
            )
            entries_df.coalesce(1).write.parquet(
                new_scratch_path(self.spark, f"run{self.run_no}", parent=self.path)
            )
            self.finished.update(issues)
