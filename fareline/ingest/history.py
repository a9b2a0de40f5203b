"""A single trip table covering all years, built from deliveries with different formats and schemas.

The table is plain Parquet, partitioned by pickup month and then by delivery. Schema evolution is metadata-only:
a new charge column is registered under ``_charges`` and reads as null from older files, which are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fareline.errors import require_equal
from fareline.feeds import YELLOW, Feed
from fareline.functions.times import month_start
from fareline.ingest.csv_loads import FileLoadResult, log_load_results, sound_files
from fareline.ingest.monthly import Landing, Status, acceptable_rows
from fareline.operators.conform import conform_to_schema
from fareline.sources.csv_files import list_csv_files
from fareline.sources.csv_lines import YELLOW_CSV_SCHEMA
from fareline.sources.files import FileSystemClient, literal_pattern
from fareline.sources.scratch import create_empty_df
from fareline.sources.warehouse import plain_name

_PARTITION_COLUMNS = ("pickup_month", "delivery")


class TripHistory:
    """The trip history table at a path. Loading a delivery overwrites its rows, unless none of its files load."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed = YELLOW) -> None:
        self.spark = spark
        self.path = path
        self._feed = feed
        self._files = FileSystemClient(spark)

    def read(self) -> DataFrame:
        """Return all trips with ``delivery`` and ``pickup_month``, or an empty DataFrame if nothing was written yet."""
        partition_fields = [
            StructField("delivery", StringType()),
            StructField("pickup_month", DateType()),
        ]
        schema = StructType([*partition_fields, *self._with_charges().schema])
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def load_parquet(
        self,
        delivery: str,
        source_dir: str,
        capitalized_columns: Sequence[str] = (),
        new_charges: Sequence[str] = (),
    ) -> list[Landing]:
        """Load the monthly files in a folder. Files that fail landing validation are rejected; the others still load.

        ``capitalized_columns`` lists additional columns that the files capitalize. ``new_charges`` become table columns.
        """
        for charge in map(plain_name, new_charges):
            if charge not in (columns := self._with_charges().schema.names):
                self._files.touch(f"{self.path}/_charges/{len(columns):04}.{charge}")
        trips, results = acceptable_rows(
            self.spark, self._with_charges().spelled(*capitalized_columns), source_dir
        )
        if accepted := [
            result for result in results if result.status is Status.ACCEPTABLE
        ]:
            self._replace(delivery, trips, sum(result.rows for result in accepted))
        return results

    def load_csv(
        self, delivery: str, source: str, schema: StructType = YELLOW_CSV_SCHEMA
    ) -> list[FileLoadResult]:
        """Load plain and gzipped CSV files. Files with any malformed line are rejected; the others still load."""
        with sound_files(self.spark, list_csv_files(self.spark, source), schema) as (
            trips,
            results,
        ):
            if not all(result.needs_attention for result in results):
                self._replace(delivery, trips, sum(result.rows for result in results))
        return log_load_results(results)

    def _with_charges(self) -> Feed:
        marker_files = self._files.matching(f"{literal_pattern(self.path)}/_charges/*")
        return self._feed.with_charges(
            *(marker.name.partition(".")[2] for marker in marker_files)
        )

    def _replace(self, delivery: str, trips: DataFrame, expected_count: int) -> None:
        delivery = plain_name(delivery)
        schema = self._with_charges().schema
        delivery_glob = (
            f"{literal_pattern(self.path)}/pickup_month=*/delivery={delivery}/*.parquet"
        )
        previous_files = set(self._files.matching(delivery_glob))
        (
            conform_to_schema(trips, schema)
            .withColumns(
                {
                    "pickup_month": month_start(self._feed.pickup),
                    "delivery": F.lit(delivery),
                }
            )
            .hint("rebalance", "pickup_month")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, "overwrite", list(_PARTITION_COLUMNS))
        )
        # Clear stale partitions: dynamic overwrite skips months in which the delivery no longer has trips.
        for stale_dir in {
            file.path.rpartition("/")[0]
            for file in previous_files.intersection(self._files.matching(delivery_glob))
        }:
            create_empty_df(self.spark, schema).write.parquet(stale_dir, "overwrite")
        actual_count = self.read().filter(F.col("delivery") == delivery).count()
        require_equal(
            f"rows of delivery {delivery}", expected=expected_count, found=actual_count
        )
