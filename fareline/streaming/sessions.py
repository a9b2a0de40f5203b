"""Streaming sessionization of for-hire pickups by dispatching base."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.feeds import FHV, Feed
from fareline.functions.text import normalize_base_number
from fareline.functions.times import month_start
from fareline.operators.intervals import build_activity_spans, merge_spans
from fareline.sources.keyed_table import KeyedTable
from fareline.sources.scratch import scratch_folder, stored
from fareline.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_file_stream,
    is_on_time,
)

_SESSION_SCHEMA = "base string, first_at timestamp_ntz, last_at timestamp_ntz, events bigint, end_month date"


def keep_base_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Maintain per-base sessions of on-time pickups at most ``gap`` apart and return the stored sessions.

    Spark's session windows emit a session only once the watermark has passed it, so a base that is
    still active would never appear. Instead, each micro-batch is aggregated into spans and merged with
    the stored sessions that end late enough to be affected. A late row can therefore extend a session
    or merge two.
    """
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    table = KeyedTable(
        spark, f"{output_dir}/sessions", schema, ["first_at", "base"], "end_month"
    )

    def process_batch(batch: Mapping[Feed, DataFrame], batch_no: int) -> None:
        pickups = (
            batch[FHV]
            .filter(is_on_time(FHV.pickup))
            .select(normalize_base_number(FHV.sender).alias("base"), FHV.pickup)
        )
        spans = build_activity_spans(
            pickups.filter("base IS NOT NULL"), "base", FHV.pickup, gap
        )
        with scratch_folder(spark, "spans") as scratch_dir:
            _merge_sessions(table, stored(spans, scratch_dir), gap, f"batch-{batch_no}")
        table.compact(least_changes=pace.compact_every)

    run_file_stream(
        spark, "sessions", [FHV], source_dir, output_dir, pace, process_batch
    )
    return table.read().selectExpr(
        "base", "first_at AS first_pickup", "last_at AS last_pickup", "events AS trips"
    )


def _merge_sessions(
    table: KeyedTable, spans: DataFrame, gap: timedelta, batch_name: str
) -> None:
    min_session_end = spans.agg(F.min("first_at") - F.lit(gap)).scalar()

    def merge_new_spans(sessions: DataFrame) -> DataFrame:
        merged = merge_spans(sessions.drop("end_month").unionByName(spans), "base", gap)
        return merged.withColumn("end_month", month_start("last_at"))

    table.revise(
        batch_name,
        matching=spans.select("base"),
        revised=merge_new_spans,
        months=F.col("end_month") >= F.trunc(min_session_end, "month"),
        candidates=lambda sessions: sessions.filter(
            F.col("last_at") >= min_session_end
        ),
    )
