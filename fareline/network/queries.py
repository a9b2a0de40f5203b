"""Named queries that run the network analyses on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.models.tables import TripTables
from fareline.network import zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality over the trips of all three services."""
    tables = TripTables(spark, data_dir)
    return zones.compute_zone_page_rank(tables.all_trips(), tables.zones)


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between zones, including pairs with no direct trips."""
    return zones.find_fastest_paths(TripTables(spark, data_dir).fhv_trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by linking each to its most frequent destination."""
    tables = TripTables(spark, data_dir)
    return zones.find_catchments(tables.all_trips(), tables.zones)
