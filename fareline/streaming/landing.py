"""Streaming ingestion of monthly files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareline.feeds import FILE_MONTH, Feed
from fareline.functions.numbers import sum_or_zero, to_amount
from fareline.operators.conform import conform_to_schema
from fareline.sources.monthly_table import MonthlyTable, highest_issues
from fareline.sources.scratch import create_small_df
from fareline.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    arrival_schema,
    run_file_stream,
)

# Partition each month by batch so that replays are idempotent: a replayed batch overwrites only its own output.
_BATCH_NO_FIELD = StructField("batch_no", IntegerType())


def land_arriving_files(
    spark: SparkSession,
    feed: Feed,
    source_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Conform each new file to the feed schema and write it to its month partition exactly once.

    Returns the ingested rows.
    """
    schema = StructType([*feed.schema, FILE_MONTH, _BATCH_NO_FIELD])
    table = MonthlyTable(spark, f"{output_dir}/{feed.name}", schema, ["batch_no"])

    def process_batch(batch: Mapping[Feed, DataFrame], batch_no: int) -> None:
        table.overwrite(
            conform_to_schema(batch[feed], feed.schema, "file_month").withColumn(
                "batch_no", F.lit(batch_no)
            )
        )

    run_file_stream(
        spark, feed.name, [feed], source_dir, output_dir, pace, process_batch
    )
    return table.read().drop("batch_no")


def keep_newest_editions(
    spark: SparkSession,
    feed: Feed,
    source_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Retain only the latest edition (highest ``issue_no``) of each month and return the stored rows.

    Editions can arrive out of order, and the files of one edition can span multiple micro-batches.
    """
    name = f"{feed.name}_editions"
    table = MonthlyTable(
        spark,
        f"{output_dir}/{name}",
        StructType([*arrival_schema(feed), _BATCH_NO_FIELD]),
        ["batch_no"],
    )

    def process_batch(batch: Mapping[Feed, DataFrame], batch_no: int) -> None:
        _write_latest_editions(
            table, batch[feed].withColumn("batch_no", F.lit(batch_no))
        )

    run_file_stream(
        spark, name, [feed], source_dir, output_dir, pace, process_batch, reissues=True
    )
    return table.read().drop("batch_no")


def edition_totals(trips: DataFrame) -> DataFrame:
    """Return the row count and revenue of ingested cab trips by file month and issue number."""
    return trips.groupBy("file_month", "issue_no").agg(
        F.count("*").alias("row_count"),
        sum_or_zero(to_amount("total_amount")).alias("revenue"),
    )


def _write_latest_editions(table: MonthlyTable, batch_df: DataFrame) -> None:
    incoming_issues = highest_issues(batch_df)
    stored_issues = highest_issues(table.read(incoming_issues))
    new_or_current_editions = []
    for month, issue_no in incoming_issues.items():
        if issue_no == stored_issues.get(month, issue_no):
            new_or_current_editions.append((month, issue_no))
        elif issue_no > stored_issues[month]:
            table.replace_month(month, batch_df.filter(F.col("issue_no") == issue_no))
    editions = create_small_df(
        batch_df.sparkSession, new_or_current_editions, "file_month date, issue_no int"
    )
    table.overwrite(batch_df.join(editions, editions.columns, "semi"))
