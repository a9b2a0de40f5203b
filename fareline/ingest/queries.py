"""Jobs that process CSV files already stored as a table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.ingest.csv_loads import quarantine_bad_lines
from fareline.models.tables import TripTables
from fareline.operators.combine import ensure_min_parallelism
from fareline.sources.csv_lines import infer_field_types
from fareline.sources.warehouse import Warehouse

CSV_LINES_TABLE = "yellow_csv_lines"


def csv_bad_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the valid CSV lines and return the malformed ones with their file, line number and rejection reason."""
    lines = _read_csv_lines(spark, data_dir)
    return quarantine_bad_lines(
        warehouse or Warehouse.fresh(spark),
        lines,
        "yellow_csv_trips",
        "yellow_csv_quarantine",
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each file to detect schema drift."""
    return infer_field_types(_read_csv_lines(spark, data_dir))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(TripTables(spark, data_dir).read(CSV_LINES_TABLE))
