"""Bounded-size monthly sketches that can be written once and merged over any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.feeds import LOCATION_COLUMNS, Feed
from fareline.functions.numbers import to_integer
from fareline.functions.times import REPORTED_YEARS, Period
from fareline.models.serving import FARE_PERCENTS, valid_fares

# 2^15 HyperLogLog buckets use 32 KB, with a relative error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# A KLL sketch with this k uses about 50 KB, with a rank error of about 0.15%.
_KLL_K = 2000


def distinct_summaries(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip keys and routes for each monthly cab file."""

    def build_pair_sketch(first: Column, second: Column) -> Column:
        pair_hash = F.when(
            first.isNotNull() & second.isNotNull(), F.xxhash64(first, second)
        )
        return F.hll_sketch_agg(pair_hash, _HLL_LG_CONFIG_K)

    return raw.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        build_pair_sketch(to_integer("vendorid"), F.col(feed.pickup)).alias(
            "trip_keys"
        ),
        build_pair_sketch(*map(F.col, LOCATION_COLUMNS)).alias("routes"),
    )


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trip keys and routes per monthly file and per feed (null ``file_month``)."""
    return monthly_sketches.groupingSets(
        [["feed", "file_month"], ["feed"]], "feed", "file_month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("trip_keys", "routes")
        ],
    )


def build_fare_sketches(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute the count and a KLL sketch of valid fares per service and month."""
    sketch = F.kll_sketch_agg_double(F.col("fare_amount").cast("double"), _KLL_K)
    monthly_groups = valid_fares(facts, period).groupBy("service_type", "year", "month")
    return monthly_groups.agg(F.count("*").alias("trips"), sketch.alias("fares"))


def estimate_fare_percentiles(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each service's upper fare percentiles per quarter and per year (null ``quarter``)."""
    year_keys = ["service_type", "year"]
    percentiles = {
        name: F.kll_sketch_get_quantile_double("fares", F.lit(percent / 100))
        for name, percent in FARE_PERCENTS.items()
    }
    return (
        monthly_sketches.withColumn("quarter", F.expr("int((month + 2) div 3)"))
        .groupingSets([[*year_keys, "quarter"], year_keys], *year_keys, "quarter")
        .agg(
            F.sum("trips").alias("trips"),
            F.kll_merge_agg_double("fares", _KLL_K).alias("fares"),
        )
        .withColumns(percentiles)
        .drop("fares")
    )
