"""Zone centrality, fastest paths and catchments. Trips are aggregated to one row per zone pair before iterating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import duration_seconds
from fareline.models.core import known_zones
from fareline.operators.graph import connected_components, page_rank, shortest_paths
from fareline.operators.percentiles import exact_percentiles
from fareline.sources.scratch import reliable_checkpoint


def build_zone_edges(trips: DataFrame) -> DataFrame:
    """Build ``src`` to ``dst`` edges with the trip count as ``weight``, excluding self-loops."""
    interzone_trips = trips.selectExpr(
        "pickup_locationid AS src", "dropoff_locationid AS dst"
    ).filter("src != dst")
    return interzone_trips.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def compute_zone_page_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the PageRank of each known zone in the trip graph. Scores sum to 1."""
    nodes = known_zones(zones).selectExpr("locationid AS node", "borough")
    scores = page_rank(nodes.select("node"), build_zone_edges(trips))
    return nodes.join(scores, "node").selectExpr(
        "node AS locationid", "borough", "score"
    )


def find_fastest_paths(fhv_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find the fastest path between each reachable pair of zones, using median for-hire trip durations.

    A zone pair is an edge if it has at least ``min_trips`` trips of positive duration. Its cost is the
    lower median of those durations.
    """
    durations = fhv_trips.select(
        F.col("pulocationid").alias("src"),
        F.col("dolocationid").alias("dst"),
        duration_seconds().alias("seconds"),
    ).filter("src != dst AND seconds > 0")
    medians = exact_percentiles(
        durations, ["src", "dst"], "seconds", {"cost": 50}, interpolate=False
    )
    edges = reliable_checkpoint(medians.filter(F.col("trips") >= min_trips))
    return (
        shortest_paths(edges)
        .join(
            edges.selectExpr("src", "dst", "cost AS direct_seconds"),
            ["src", "dst"],
            "left",
        )
        .withColumnsRenamed(
            {
                "src": "from_locationid",
                "dst": "to_locationid",
                "cost": "total_seconds",
                "hops": "legs",
            }
        )
    )


def find_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each known zone to its most frequent destination and label the connected components as catchments."""
    top_destinations = (
        build_zone_edges(trips)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min_by("dst", F.struct(-F.col("weight"), "dst")).alias("dst"))
    )
    links = reliable_checkpoint(
        known_zones(zones)
        .selectExpr("locationid AS node")
        .join(top_destinations, "node", "left")
    )
    return links.join(connected_components(links), "node").selectExpr(
        "node AS locationid",
        "dst AS top_destination",
        "component AS catchment_id",
        "size AS catchment_zones",
    )
