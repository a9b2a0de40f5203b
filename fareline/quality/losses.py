"""Audits of which rows the models drop, and why."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import CAB_FEEDS, LOCATION_COLUMNS, Feed
from fareline.functions.numbers import (
    amount_difference,
    amount_times,
    sum_or_zero,
    to_amount,
)
from fareline.functions.text import surrogate_key
from fareline.models.core import ROUTE_KEY, UNKNOWN_BOROUGH, join_zones
from fareline.models.staging import (
    DEDUP_ORDER,
    SERVICE_TRIP_KEY,
    comparable,
    union_keyed_rows,
    stage_cab_trips,
    stage_fhv_trips,
)
from fareline.operators.combine import semi_join_keys


def find_duplicate_keys(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return trip IDs shared by multiple raw rows, with the revenue kept and dropped by deduplication.

    A ``versions`` count of 1 means exact duplicates; more indicates corrections, refunds or different trips.
    Keys are counted first, so only rows with duplicate keys are normalized and compared.
    """
    keyed = union_keyed_rows(raw)
    duplicate_keys = (
        keyed.groupBy(*SERVICE_TRIP_KEY).count().filter("count > 1").drop("count")
    )
    normalized = semi_join_keys(keyed, duplicate_keys).withColumns(
        {c: comparable(c) for c in DEDUP_ORDER}
    )
    versions = normalized.groupBy(*SERVICE_TRIP_KEY, *DEDUP_ORDER).agg(
        F.count("*").alias("copies")
    )
    total = to_amount("total_amount")
    key_stats = versions.groupBy(*SERVICE_TRIP_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max("total_amount").alias("total_amount"),
        sum_or_zero(amount_times(total, F.col("copies"))).alias("all_totals"),
    )
    return key_stats.filter("copies > 1").select(
        "service_type",
        surrogate_key("vendorid", "pickup_datetime").alias("tripid"),
        "copies",
        "versions",
        total.alias("kept_total"),
        amount_difference(F.col("all_totals"), F.coalesce(total, F.lit(0))).alias(
            "dropped_total"
        ),
    )


def build_row_loss_funnel(raw: DataFrame, feed: Feed, zones: DataFrame) -> DataFrame:
    """Return a one-row summary counting each raw row under the first step that drops it, or under ``kept``."""
    if feed in CAB_FEEDS:
        staged = join_zones(stage_cab_trips(raw, feed, ROUTE_KEY), zones, how="left")
    else:
        staged = join_zones(stage_fhv_trips(raw), zones, LOCATION_COLUMNS, how="left")
    # Count raw and staged rows in a single aggregation; their difference gives the duplicate count.
    flags = raw.selectExpr(f"{feed.sender} IS NOT NULL AS has_sender").unionByName(
        staged.selectExpr(
            "pickup_borough IS NOT NULL AS has_pickup",
            "dropoff_borough IS NOT NULL AS has_dropoff",
        ),
        allowMissingColumns=True,
    )
    return flags.selectExpr(
        "count(has_sender) AS raw_rows",
        "count_if(NOT has_sender) AS no_sender",
        "count_if(has_sender) - count(has_pickup) AS repeated_key",
        "count_if(NOT has_pickup) AS no_pickup_zone",
        "count_if(has_pickup AND NOT has_dropoff) AS no_dropoff_zone",
        "count_if(has_pickup AND has_dropoff) AS kept",
    )


def find_unmatched_locations(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff location IDs that match no known zone, with the reason and raw row count."""
    reason = (
        F.when(F.col("locationid").isNull(), "null_id")
        .when(F.col("listed").isNull(), "not_listed")
        .when(F.col("borough").isNull(), "null_borough")
        .when(F.col("borough") == UNKNOWN_BOROUGH, "unknown_borough")
    )
    return (
        raw.selectExpr(
            "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)"
        )
        .groupBy("trip_end", "locationid")
        .agg(F.count("*").alias("trips"))
        .join(zones.withColumn("listed", F.lit(True)), "locationid", "left")
        .select("trip_end", "locationid", reason.alias("reason"), "trips")
        .filter("reason IS NOT NULL")
    )
