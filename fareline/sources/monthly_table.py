"""A plain Parquet table, partitioned by source file month, that supports overwriting individual months."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.sources.files import FileSystemClient
from fareline.sources.scratch import create_empty_df, written_unsorted


@dataclass(frozen=True)
class MonthlyTable:
    """A table stored in one directory. ``schema`` includes ``file_month`` and any ``subpartitions`` columns."""

    spark: SparkSession
    path: str
    schema: StructType
    subpartitions: Sequence[str] = ()

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Return all rows, or only those in ``months``. A table that was never written reads as empty."""
        if not FileSystemClient(self.spark).exists(self.path):
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )
        return (
            df if months is None else df.filter(F.col("file_month").isin(list(months)))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Spark stages the new files and swaps each partition directory when the job commits, so
        a partition never mixes old and new rows and a failed job changes nothing.
        """
        with written_unsorted(df) as unsorted_df:
            writer = unsorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("file_month", *self.subpartitions).parquet(self.path)

    def replace_month(self, month: date, df: DataFrame) -> None:
        """Overwrite one month, including all its subpartitions, with that month's rows from ``df``."""
        writer = (
            df.filter(F.col("file_month") == month)
            .drop("file_month")
            .write.partitionBy(*self.subpartitions)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/file_month={month}", "overwrite"
        )


def highest_issues(editions_df: DataFrame) -> dict[date, int]:
    """Return the highest ``issue_no`` for each ``file_month``."""
    return dict(editions_df.groupBy("file_month").agg(F.max("issue_no")).collect())
