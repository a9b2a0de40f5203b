"""Resumable backfill of the full history of multiple feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.feeds import FEEDS, Feed
from fareline.ingest.monthly import Landing, Status, land_months, raw_table
from fareline.operators.combine import union_all
from fareline.sources.ledger import MonthLedger


def get_backfill_ledger(spark: SparkSession, raw_dir: str) -> MonthLedger:
    """Return the ledger of months that have been backfilled into ``raw_dir``."""
    return MonthLedger(spark, f"{raw_dir}/backfill_ledger")


def backfill(
    spark: SparkSession,
    source_dir: str,
    raw_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    months_per_step: int = 6,
    before_batch: Callable[[Sequence[date]], None] | None = None,
) -> list[Landing]:
    """Ingest all pending months of the feeds, oldest first, in batches of ``months_per_step``.

    A month is recorded in the ledger only after its data is committed, so a restart skips completed months,
    overwrites partially written ones and loses at most one batch of work. Missing, rejected and
    failed months are retried. The ``before_batch`` callback receives each batch's months and can report progress
    or abort the run by raising an exception.
    """
    ledger = get_backfill_ledger(spark, raw_dir)
    pending_months = {
        feed: {
            month for month in feed.months if (feed.name, month) not in ledger.finished
        }
        for feed in feeds
    }

    def ingest_batch(months: Sequence[date]) -> list[Landing]:
        def ingest_feed(feed: Feed) -> list[Landing]:
            return land_months(
                spark,
                feed,
                source_dir,
                raw_dir,
                pending_months[feed].intersection(months),
            )

        if before_batch:
            before_batch(months)
        results = [
            result
            for feed_results in run_concurrently(spark, ingest_feed, feeds)
            for result in feed_results
        ]
        ledger.record(
            {
                (r.feed, r.month): r.issue_no
                for r in results
                if r.status is Status.LANDED
            }
        )
        return results

    sorted_months = sorted(set().union(*pending_months.values()))
    batches = [
        sorted_months[i : i + months_per_step]
        for i in range(0, len(sorted_months), months_per_step)
    ]
    return [result for batch in batches for result in ingest_batch(batch)]


def summarize_landed_months(
    spark: SparkSession, raw_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the raw layer's row count per feed and month, with the backfill run that ingested it, if any."""
    raw_df = union_all(
        raw_table(spark, feed, raw_dir)
        .read()
        .select(F.lit(feed.name).alias("feed"), "file_month")
        for feed in feeds
    )
    runs_df = (
        get_backfill_ledger(spark, raw_dir)
        .read()
        .drop("issue_no")
        .withColumnRenamed("run_no", "landed_in_run")
    )
    return (
        raw_df.groupBy(*raw_df.columns)
        .agg(F.count("*").alias("row_count"))
        .join(runs_df, raw_df.columns, "left")
    )
