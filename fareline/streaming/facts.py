"""Incrementally update the fact table as cab files arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareline.feeds import CAB_FEEDS, Feed
from fareline.plans.incremental import FactStore
from fareline.streaming.arrivals import AVAILABLE_NOW, TriggerConfig, run_file_stream


def keep_facts_current(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge arriving green and yellow cab files into the fact table and return it.

    Duplicates can arrive arbitrarily far apart and the best record must be kept rather than the first, so
    streaming deduplication is unsuitable: the table itself holds the state. Merges are idempotent on replay.
    """
    fact_store = FactStore(output_dir, zones)

    def merge_batch(dfs_by_feed: Mapping[Feed, DataFrame], _: int) -> None:
        fact_store.merge(dfs_by_feed, from_files=True)
        fact_store.table.compact(least_changes=pace.compact_every)

    run_file_stream(
        spark, "facts", CAB_FEEDS, source_dir, output_dir, pace, merge_batch
    )
    return fact_store.facts()
