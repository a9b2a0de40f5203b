"""Incremental aggregations over a stream of yellow taxi files.

Each micro-batch is aggregated separately and merged into a stored table, once per batch number. There
is no watermark, so files can arrive out of order and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.feeds import YELLOW, Feed
from fareline.functions.numbers import sum_or_zero, to_amount
from fareline.functions.times import month_start
from fareline.reports.tips import tip_metrics_by_borough, tip_totals_by_location
from fareline.sources.keyed_table import KeyedTable
from fareline.sources.scratch import create_empty_df, stored
from fareline.sources.versions import VersionedTable
from fareline.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    arrival_schema,
    run_file_stream,
    is_on_time,
)


def keep_hourly_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain trip counts and revenue by pickup hour and location, and return the totals.

    Rows that are not on time for their file are quarantined in the ``set_aside`` table.
    """
    schema = _hourly_totals(create_empty_df(spark, arrival_schema(YELLOW))).schema
    table = KeyedTable(
        spark,
        f"{output_dir}/hourly_revenue",
        schema,
        ["hour_start", "pulocationid"],
        "pickup_month",
    )

    def process_batch(batch: Mapping[Feed, DataFrame], batch_no: int) -> None:
        trips = batch[YELLOW]
        on_time = is_on_time(YELLOW.pickup)
        stored(trips.filter(~on_time), f"{output_dir}/set_aside/batch_no={batch_no}")
        _merge_totals_idempotently(
            table, _hourly_totals(trips.filter(on_time)), batch_no, pace
        )

    run_file_stream(
        spark, "hourly_revenue", [YELLOW], source_dir, output_dir, pace, process_batch
    )
    return table.read().drop("pickup_month")


def keep_borough_tips(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain both cumulative tip metrics by pickup borough, including late rows, and return the stored result."""

    def aggregate_tips(trips: DataFrame) -> DataFrame:
        return tip_totals_by_location(trips, "file_month")

    empty_totals = aggregate_tips(create_empty_df(spark, arrival_schema(YELLOW)))
    totals_table = KeyedTable(
        spark,
        f"{output_dir}/tip_totals",
        empty_totals.schema,
        ["pulocationid"],
        "file_month",
    )
    metrics_table = VersionedTable(spark, f"{output_dir}/borough_tips")

    def process_batch(batch: Mapping[Feed, DataFrame], batch_no: int) -> None:
        _merge_totals_idempotently(
            totals_table, aggregate_tips(batch[YELLOW]), batch_no, pace
        )
        metrics_table.write_next(tip_metrics_by_borough(totals_table.read(), zones))
        metrics_table.finish()

    run_file_stream(
        spark, "borough_tips", [YELLOW], source_dir, output_dir, pace, process_batch
    )
    current_version = metrics_table.current()
    return (
        spark.read.parquet(current_version.folder)
        if current_version
        else tip_metrics_by_borough(empty_totals, zones)
    )


def _merge_totals_idempotently(
    table: KeyedTable, totals: DataFrame, batch_no: int, pace: TriggerConfig
) -> None:
    group_columns = [*table.keys, table.month_column]
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.columns if name not in group_columns
    ]
    table.upsert(
        totals,
        resolve=lambda df: df.groupBy(*group_columns).agg(*sum_exprs),
        name=f"batch-{batch_no}",
    )
    table.compact(least_changes=pace.compact_every)


def _hourly_totals(trips: DataFrame) -> DataFrame:
    # Avoid ``date_trunc``, which converts through the session time zone and is affected by DST gaps.
    hour_start = f"cast(to_date({YELLOW.pickup}) AS timestamp_ntz) + INTERVAL 1 HOUR * hour({YELLOW.pickup})"
    return (
        trips.groupBy(F.expr(hour_start).alias("hour_start"), "pulocationid")
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero(to_amount("total_amount")).alias("revenue"),
        )
        .withColumn("pickup_month", month_start("hour_start"))
    )
