"""Access to the source tables in a directory and the core models derived from them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.feeds import CAB_FEEDS, FHV, FILE_MONTH, ZONES_SCHEMA, ZONES_TABLE, Feed
from fareline.models.core import (
    ROUTE_KEY,
    build_fhv_trip_dimension,
    build_trip_facts,
    union_cab_and_fhv_trips,
)
from fareline.models.staging import STAGED_COLUMNS, stage_fhv_trips, stage_services
from fareline.operators.combine import union_all
from fareline.sources.versions import VersionedTable
from fareline.sources.warehouse import find_table_path


class TripTables:
    """Reader for source tables in a warehouse location or a plain directory.

    A plain directory holds one ``<name>.parquet`` file or subdirectory per table, and its feed tables
    use the published schema plus a ``file_month`` column.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._is_warehouse = (
            find_table_path(spark, self.data_dir, ZONES_TABLE) is not None
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        warehouse_path = self._is_warehouse and find_table_path(
            self.spark, self.data_dir, name
        )
        return warehouse_path or f"{self.data_dir}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as stored. Passing ``schema`` avoids a schema inference job."""
        if self._is_warehouse and (
            version := VersionedTable(self.spark, f"{self.data_dir}/{name}").current()
        ):
            schema = version.schema
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, including ``file_month``."""
        if self._is_warehouse:
            return self.read(feed.table).select(*feed.table_columns)
        return self.read(feed.table, StructType([*feed.published_schema, FILE_MONTH]))

    def reissues(self, feed: Feed) -> DataFrame:
        """Read the rows from a feed's corrected monthly files."""
        return self.read(f"{feed.name}_reissues")

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return self.read(ZONES_TABLE, ZONES_SCHEMA)

    def cabs(self) -> dict[Feed, DataFrame]:
        """Return the raw rows of both cab feeds, keyed by feed."""
        return {feed: self.raw(feed) for feed in CAB_FEEDS}

    def per_feed(
        self, feeds: Iterable[Feed], report_fn: Callable[[DataFrame, Feed], DataFrame]
    ) -> DataFrame:
        """Run a report on each feed's raw rows and union the results, with a leading ``feed`` name column."""
        return union_all(
            report_fn(self.raw(feed), feed).select(F.lit(feed.name).alias("feed"), "*")
            for feed in feeds
        )

    def facts(self, *columns: str, doubles: Collection[str] = ()) -> DataFrame:
        """Build trip facts with service, pickup time, zones, the staged ``columns``, and ``doubles`` cast to double.

        Facts are always staged from the source tables, so they are complete and current regardless of what
        has been materialized. Request only the columns a report needs so deduplication can prune the rest.
        """
        selected_cols = list(
            dict.fromkeys(("pickup_datetime", *ROUTE_KEY, *columns, *doubles))
        )
        return build_trip_facts(
            stage_services(self.cabs(), selected_cols, doubles), self.zones
        )

    def whole_facts(self) -> DataFrame:
        """Build trip facts with all columns."""
        return self.facts(*STAGED_COLUMNS)

    def fare_facts(self) -> DataFrame:
        """Build trip facts with the columns needed for fare percentiles."""
        return self.facts("payment_type", doubles=("fare_amount", "trip_distance"))

    def fhv_trips(self) -> DataFrame:
        """Return for-hire trips between known zones."""
        return build_fhv_trip_dimension(stage_fhv_trips(self.raw(FHV)), self.zones)

    def all_trips(self, *columns: str) -> DataFrame:
        """Union the trips of all three services, selecting columns as in ``facts``."""
        return union_cab_and_fhv_trips(self.facts(*columns), self.fhv_trips())
