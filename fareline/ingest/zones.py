"""Land and load the zone lookup, which is published as a single CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.feeds import ZONES_SCHEMA, ZONES_TABLE
from fareline.sources.files import FileSystemClient
from fareline.sources.warehouse import Warehouse

# Quotes inside quoted fields are escaped by doubling; there is no other escape character.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup with its declared schema, failing on malformed rows. Only empty fields are null, not ``N/A``."""
    return spark.read.csv(
        path,
        ZONES_SCHEMA,
        header=True,
        multiLine=True,
        mode="FAILFAST",
        **QUOTE_ESCAPE_OPTIONS,
    )


def land_zone_file(spark: SparkSession, source_path: str, raw_dir: str) -> str:
    """Copy the lookup file into the raw folder unchanged, and return the target path."""
    target_path = f"{raw_dir}/zones/{ZONES_TABLE}.csv"
    FileSystemClient(spark).copy(source_path, target_path)
    return target_path


def load_zones(warehouse: Warehouse, path: str, table: str = ZONES_TABLE) -> DataFrame:
    """Replace the lookup table from a CSV file and return it. A malformed file leaves the table unchanged."""
    return warehouse.replace_table(table, read_zone_file(warehouse.spark, path))
