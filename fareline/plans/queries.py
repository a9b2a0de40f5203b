"""Entry points for warehouse builds, layouts and merges over a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.errors import require_equal
from fareline.feeds import FEEDS, GREEN, LOCATION_COLUMNS, YELLOW
from fareline.functions.times import month_start
from fareline.models.tables import TripTables
from fareline.operators.combine import union_all
from fareline.plans import layouts
from fareline.plans.build import VIEW, get_all_models, build_models
from fareline.plans.corrections import apply_corrections
from fareline.plans.incremental import (
    FactStore,
    compact_facts,
    compare_monthly_snapshots,
    upsert_trips,
)
from fareline.sources.scratch import new_scratch_path, stored
from fareline.sources.warehouse import Warehouse

RECENT_YELLOW_TABLE = "yellow_trips_2024"
EARLY_MARCH = (datetime(2024, 3, 1), datetime(2024, 3, 15))
# Inclusive cutoff months for the initial load and each subsequent merge.
_MERGE_CUTOFFS = (date(2020, 10, 1), date(2020, 11, 1), date.max)

# DuckDB SQL equivalent of ``apply_corrections_to_facts``: a full rebuild from the latest edition of each month.
# Each placeholder takes the SQL statement of the same name.
CORRECTED_FACTS_SQL = """
WITH newest AS (
    SELECT * EXCLUDE (issue_no) FROM ({yellow_editions})
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
)
SELECT * FROM (WITH yellow_trips AS (FROM newest) SELECT * FROM ({fact_trips}))
"""


def build_all_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all nine models from the tables in ``data_dir`` and return their row counts."""
    tables = TripTables(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    for feed in FEEDS:
        warehouse.replace_external_table(feed.table, tables.path(feed.table))
    built_models = build_models(warehouse, zone_lookup=tables.zones)
    return union_all(
        built_models[model.name].select(
            F.lit(model.name).alias("model"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
        )
        for model in get_all_models()
    )


def lasting_model_views(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    added_from: date = date(2019, 12, 1),
) -> DataFrame:
    """Create persistent views and count their rows from new sessions, before and after appending later files."""
    tables, warehouse = TripTables(spark, data_dir), warehouse or Warehouse.fresh(spark)
    views = [model.name for model in get_all_models() if model.materialization == VIEW]
    is_new = F.col("file_month") >= added_from
    counts_dir = new_scratch_path(spark, "view-readings")

    def count_in_new_session(count_column: str) -> DataFrame:
        session = spark.newSession()
        df = union_all(
            session.table(warehouse.table_name(name))
            .select(F.lit(name), month_start())
            .toDF("model", "pickup_month")
            for name in views
        )
        stored(
            df.groupBy(*df.columns).agg(F.count("*").alias(count_column)),
            f"{counts_dir}/{count_column}",
        )
        return spark.read.parquet(f"{counts_dir}/{count_column}")

    run_concurrently(
        spark,
        lambda feed: warehouse.replace_table(
            feed.table, tables.raw(feed).filter(~is_new)
        ),
        FEEDS,
    )
    build_models(warehouse, views, zone_lookup=tables.zones)
    counts_before = count_in_new_session("rows_before")
    run_concurrently(
        spark,
        lambda feed: warehouse.append_to_table(
            feed.table, tables.raw(feed).filter(is_new)
        ),
        FEEDS,
    )
    counts = counts_before.unionByName(
        count_in_new_session("rows_after"), allowMissingColumns=True
    ).fillna(0)
    return counts.groupBy("model", "pickup_month").agg(
        *[F.sum(c).alias(c) for c in ("rows_before", "rows_after")]
    )


def trip_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the recent yellow table without reading any columns."""
    return _read_recent_yellow(spark, data_dir).agg(F.count("*").alias("row_count"))


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct pickup location IDs in the recent yellow table."""
    return _read_recent_yellow(spark, data_dir).agg(
        F.count_distinct("pulocationid").alias("pickup_locations")
    )


def trip_location_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Read only the given columns from the recent yellow table."""
    return _read_recent_yellow(spark, data_dir).select(*columns)


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recent yellow records whose fare is exactly zero."""
    return layouts.zero_fares(_read_recent_yellow(spark, data_dir)).agg(
        F.count("*").alias("zero_fare_trips")
    )


def partitioned_clustered_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write recent yellow trips partitioned by dropoff date and clustered by vendor, and count rows per group."""
    table = _write_partitioned(_read_recent_yellow(spark, data_dir), warehouse)
    return table.groupBy(layouts.DROPOFF_DATE, "vendorid").agg(
        F.count("*").alias("row_count")
    )


def vendors_in_dropoff_range(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str | None = None,
    first: datetime = EARLY_MARCH[0],
    last: datetime = EARLY_MARCH[1],
) -> DataFrame:
    """Return the distinct vendors with a dropoff in the time range, using partition pruning.

    If ``table`` is given, it is only read. Otherwise, a partitioned table is built and validated against its source.
    """

    def get_vendors(trips: DataFrame) -> DataFrame:
        return (
            layouts.filter_by_dropoff_range(trips, first, last)
            .select("vendorid")
            .distinct()
        )

    if table:
        return get_vendors(
            warehouse.read(table)
            if warehouse
            else TripTables(spark, data_dir).read(table)
        )
    source = _read_recent_yellow(spark, data_dir)
    expected = get_vendors(source)
    vendors = get_vendors(_write_partitioned(source, warehouse))
    mismatches = expected.union(vendors).groupBy("vendorid").count().filter("count = 1")
    require_equal(
        "vendors that only one of the two tables gives",
        expected=0,
        found=mismatches.count(),
    )
    return vendors


def upsert_reissued_trips(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Store the staged yellow trips as issue 1, upsert the corrected files into them, and return the table."""
    tables = TripTables(spark, data_dir)
    table_dir = table_dir or new_scratch_path(spark, "yellow-trips")
    upsert_trips(table_dir, tables.raw(YELLOW).withColumn("issue_no", F.lit(1)), YELLOW)
    return upsert_trips(table_dir, tables.reissues(YELLOW), YELLOW)


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    facts_dir: str | None = None,
    steps: Sequence[date] = _MERGE_CUTOFFS,
) -> DataFrame:
    """Load the facts incrementally and compare the initial and final snapshots by service and pickup month."""
    store = _merge_incrementally(TripTables(spark, data_dir), facts_dir, steps)
    return compare_monthly_snapshots(store.facts(as_of=1), store.facts())


def compact_merged_facts(
    spark: SparkSession,
    data_dir: str,
    facts_dir: str | None = None,
    steps: Sequence[date] = _MERGE_CUTOFFS,
) -> DataFrame:
    """Load the facts incrementally, compact them into plain Parquet, and return the compacted table."""
    return compact_facts(
        spark, _merge_incrementally(TripTables(spark, data_dir), facts_dir, steps).path
    )


def apply_corrections_to_facts(
    spark: SparkSession,
    data_dir: str,
    facts_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store the facts and the revenue report, apply the corrected yellow files to both, and return the facts."""
    tables = TripTables(spark, data_dir)
    store = FactStore(facts_dir or new_scratch_path(spark, "facts"), tables.zones)
    editions = (
        tables.raw(YELLOW)
        .withColumn("issue_no", F.lit(1))
        .unionByName(tables.reissues(YELLOW))
    )
    apply_corrections(
        warehouse or Warehouse.fresh(spark), store, editions, tables.raw(GREEN)
    )
    return store.facts()


def _merge_incrementally(
    tables: TripTables, facts_dir: str | None, steps: Sequence[date]
) -> FactStore:
    store = FactStore(
        facts_dir or new_scratch_path(tables.spark, "facts"), tables.zones
    )
    sources = tables.cabs()
    for cutoff in steps:
        store.refresh(sources, cutoff)
    return store


def _read_recent_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).read(RECENT_YELLOW_TABLE)


def _write_partitioned(trips: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    warehouse = warehouse or Warehouse.fresh(trips.sparkSession)
    return layouts.partition_by_dropoff(warehouse, trips, "yellow_trips_by_dropoff")
