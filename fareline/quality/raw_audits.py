"""Audits of raw monthly files. All rows are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import LOCATION_COLUMNS, Feed
from fareline.functions.numbers import (
    AMOUNT,
    amount_times,
    comparable_amount,
    sum_or_zero,
    to_amount,
    to_integer,
)
from fareline.functions.times import month_start, calendar_months_between
from fareline.models.staging import CHARGE_COLUMNS
from fareline.operators.combine import semi_join_keys

_ALL_CHARGE_COLUMNS = (*CHARGE_COLUMNS, "congestion_surcharge", "airport_fee")


def pickup_month_fit(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's pickups by age bucket: in the file month, 1-12 months earlier, older, future or null."""
    age_buckets = {
        "in_month": "age = 0",
        "late": "age BETWEEN 1 AND 12",
        "stale": "age > 12",
        "ahead": "age < 0",
        "undated": "age IS NULL",
    }
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in age_buckets.items()
    ]
    with_age = raw.withColumn(
        "age", calendar_months_between(F.to_date(feed.pickup), F.col("file_month"))
    )
    return with_age.groupBy("file_month").agg(F.count("*").alias("row_count"), *counts)


def profile_numeric_columns(raw: DataFrame) -> DataFrame:
    """Compute min, max and null, non-finite, distinct and fractional counts per monthly file and numeric column.

    The files are scanned once. Values are aggregated map-side, so only distinct values are shuffled.
    """
    numeric_columns = [
        (name, dtype) for name, dtype in raw.dtypes if dtype in ("double", "bigint")
    ]
    # Large bigints lose precision as doubles, so also group by the exact value to keep them distinct.
    stack_args = ", ".join(
        f"{index}, double({name}), {name if dtype == 'bigint' else 'bigint(NULL)'}"
        for index, (name, dtype) in enumerate(numeric_columns)
    )
    column_names = F.lit([name.lower() for name, _ in numeric_columns])
    return (
        raw.selectExpr(
            "file_month",
            f"stack({len(numeric_columns)}, {stack_args}) AS (column_no, value, exact_value)",
        )
        .groupBy("file_month", "column_no", "value", "exact_value")
        .agg(F.count("*").alias("copies"))
        .withColumn("finite", F.when(F.abs("value") < float("inf"), F.col("value")))
        .groupBy("file_month", column_names[F.col("column_no")].alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            F.expr(
                "sum(if(value IS NOT NULL AND finite IS NULL, copies, 0)) AS nonfinite_count"
            ),
            F.count("finite").alias("distinct_count"),
            F.expr("sum(if(finite != rint(finite), copies, 0)) AS fraction_count"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )


def total_reconciliation(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per monthly file, count trips whose total differs from their charges by over a cent, and compute the net gap."""
    charges = [charge for charge in _ALL_CHARGE_COLUMNS if charge in feed.schema.names]

    def build_gap_expr(decimal_type: str) -> str:
        expr = "total_amount"
        for charge in charges:
            expr = f"try_cast({expr} AS {decimal_type}) - try_cast(coalesce({charge}, 0) AS {decimal_type})"
        return expr

    # Decimal subtraction needs a spare digit of precision to preserve scale 9. Fall back to the wider type on overflow.
    exact_gap = f"coalesce({build_gap_expr('decimal(37,9)')}, cast({build_gap_expr(AMOUNT)} AS {AMOUNT}))"
    return (
        raw.withColumns(
            {column: to_amount(column) for column in ("total_amount", *charges)}
        )
        .filter("total_amount IS NOT NULL")
        .selectExpr("file_month", f"{exact_gap} AS gap")
        .groupBy("file_month")
        .agg(
            F.count("*").alias("checked"),
            F.expr("count_if(gap > 0.01) AS total_too_high"),
            F.expr("count_if(gap < -0.01) AS total_too_low"),
            F.sum("gap").alias("net_gap"),
        )
    )


def match_refunds(raw: DataFrame, feed: Feed) -> DataFrame:
    """Summarize refunds with and without a matching charge for the same trip, per pickup month.

    Each row is matched at most once. Counting refunds and charges per trip and amount gives the number of
    matches without a self-join, whose output would grow quadratically with a trip's duplicates. Keys
    with no refund are filtered out before the aggregation.
    """
    match_key = [feed.pickup, feed.dropoff, "vendorid", *LOCATION_COLUMNS, "amount"]
    normalized = (
        raw.withColumns(
            {column: to_integer(column) for column in ("vendorid", *LOCATION_COLUMNS)}
        )
        .withColumn("total", comparable_amount("total_amount"))
        .withColumn("amount", F.abs("total"))
    )
    counts_by_key = (
        semi_join_keys(
            normalized, normalized.filter("total < 0").select(*match_key).distinct()
        )
        .groupBy(*match_key)
        .agg(
            F.expr("count_if(total < 0) AS refunds"),
            F.expr("count_if(total > 0) AS charges"),
        )
    )
    match_count = F.least("refunds", "charges")
    return counts_by_key.groupBy(month_start(feed.pickup).alias("pickup_month")).agg(
        F.sum("refunds").alias("refunds"),
        F.sum(match_count).alias("matched_refunds"),
        sum_or_zero(amount_times(to_amount("amount"), match_count)).alias(
            "matched_amount"
        ),
        sum_or_zero(
            amount_times(to_amount("amount"), F.col("refunds") - match_count)
        ).alias("unmatched_amount"),
    )
