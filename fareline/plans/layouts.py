"""Physical layouts for trip tables and the queries that benefit from them."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.feeds import YELLOW, Feed
from fareline.functions.numbers import to_integer
from fareline.functions.times import timestamp_ntz_literal
from fareline.operators.combine import union_all
from fareline.sources.warehouse import Warehouse

DROPOFF_DATE = "dropoff_date"


def create_external_and_managed_tables(
    warehouse: Warehouse, pattern: str, name: str
) -> DataFrame:
    """Create ``<name>_external`` over the files matching ``pattern`` and copy it into the managed table ``<name>``.

    Returns the row count of each table.
    """
    external = warehouse.replace_external_table(f"{name}_external", pattern)
    tables = {
        "external": external,
        "managed": warehouse.replace_managed_table(name, external),
    }
    return union_all(
        table.select(F.lit(kind).alias("table_kind"), F.count("*").alias("row_count"))
        for kind, table in tables.items()
    )


def partition_by_dropoff(
    warehouse: Warehouse, trips: DataFrame, name: str, feed: Feed = YELLOW
) -> DataFrame:
    """Write trips partitioned by dropoff date and clustered by vendor.

    Adaptive query execution sizes the tasks and splits skewed (date, vendor) partitions. This
    produces few files per date, with statistics that enable data skipping by vendor.
    """
    dated = trips.withColumn(DROPOFF_DATE, F.to_date(feed.dropoff))
    clustered = dated.hint("rebalance", DROPOFF_DATE, feed.sender).sortWithinPartitions(
        DROPOFF_DATE, feed.sender
    )
    return warehouse.replace_table(name, clustered, partition_by=[DROPOFF_DATE])


def create_layouts(
    warehouse: Warehouse, pattern: str, name: str, feed: Feed = YELLOW
) -> dict[str, str]:
    """Create or replace external, managed and partitioned tables from the same files, and return their names."""
    table_names = {
        "external": f"{name}_external",
        "managed": name,
        "partitioned": f"{name}_by_dropoff",
    }
    external = warehouse.replace_external_table(table_names["external"], pattern)
    write_jobs = [
        lambda: warehouse.replace_managed_table(name, external),
        lambda: partition_by_dropoff(
            warehouse, external, table_names["partitioned"], feed
        ),
    ]
    run_concurrently(warehouse.spark, lambda job: job(), write_jobs)
    return table_names


def run_standard_queries(
    warehouse: Warehouse, name: str, start: datetime, end: datetime, feed: Feed = YELLOW
) -> DataFrame:
    """Count a cab table's records, distinct pickup locations and zero fares, and list vendors in a dropoff range.

    Each query is read-only and scans only the columns and partitions it needs.
    """
    trips = warehouse.read(name)
    results = {
        "records": trips.agg(F.count("*")),
        "pickup_locations": trips.agg(F.count_distinct("pulocationid")),
        "zero_fares": zero_fares(trips).agg(F.count("*")),
        "vendor_in_range": filter_by_dropoff_range(trips, start, end, feed)
        .select(to_integer(feed.sender))
        .distinct(),
    }
    return union_all(
        df.toDF("answer").select(F.lit(query_name).alias("question"), "answer")
        for query_name, df in results.items()
    )


def zero_fares(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is exactly zero."""
    # Parquet distinguishes -0.0 from 0.0, so an equality pushdown could miss rows. This range matches only those two.
    return trips.filter(
        (F.col("fare_amount") > -math.ulp(0)) & (F.col("fare_amount") < math.ulp(0))
    )


def filter_by_dropoff_range(
    trips: DataFrame, start: datetime, end: datetime, feed: Feed = YELLOW
) -> DataFrame:
    """Return trips with a dropoff time between ``start`` and ``end``, inclusive.

    Spark cannot infer the partition date from the dropoff time, so partitioned tables
    get an explicit date predicate to enable partition pruning.
    """
    if DROPOFF_DATE in trips.columns:
        trips = trips.filter(F.col(DROPOFF_DATE).between(start.date(), end.date()))
    return trips.filter(
        F.col(feed.dropoff).between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
