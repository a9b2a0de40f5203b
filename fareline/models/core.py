"""Core models: the zone dimension, and trips with the zones of both their ends.

The zone joins carry no broadcast hint. Spark broadcasts the lookup because its measured size is
below ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles and splits busy zones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.feeds import FHV
from fareline.functions.times import Period, month_start
from fareline.models.staging import PAYMENT_COLUMNS, TRIP_DETAIL_COLUMNS

UNKNOWN_BOROUGH = "Unknown"
MISSING_ZONE_NAME = "MISSING"
PICKUP_MONTH = "pickup_month"

TRIP_ENDS = ("pickup", "dropoff")
ROUTE_KEY = ("pickup_locationid", "dropoff_locationid")
ZONE_COLUMNS = tuple(
    f"{end}_{attribute}" for end in TRIP_ENDS for attribute in ("borough", "zone")
)
CALENDAR_FIELDS = tuple(
    f"{field}({FHV.pickup}) AS {field}" for field in ("year", "month", "quarter")
)
FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    *(
        f"{end}_{attribute}"
        for end in TRIP_ENDS
        for attribute in ("locationid", "borough", "zone")
    ),
    *TRIP_DETAIL_COLUMNS,
    *PAYMENT_COLUMNS,
)


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """The zone lookup with borough service zones named after the green cabs that serve them."""
    renamed = F.replace("service_zone", F.lit("Boro"), F.lit("Green"))
    return lookup.select("locationid", "borough", "zone", renamed.alias("service_zone"))


def known_zones(zones: DataFrame) -> DataFrame:
    """The zones that lie in a real borough."""
    return zones.filter(F.col("borough") != UNKNOWN_BOROUGH)


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    id_columns: Sequence[str] = ROUTE_KEY,
    how: str = "inner",
) -> DataFrame:
    """Add the borough and zone of both ends.

    The inner join drops trips with an end outside the known zones; a left join leaves its borough null.
    """
    known = known_zones(zones).select("locationid", "borough", "zone")
    for end, id_column in zip(TRIP_ENDS, id_columns, strict=True):
        trips = trips.join(
            known.toDF(id_column, f"{end}_borough", f"{end}_zone"), id_column, how
        )
    return trips


def build_trip_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The staged cab trips whose two ends are known zones, with the columns that they were staged with."""
    placed = join_zones(staged, zones)
    present = set(placed.columns)
    return placed.selectExpr(*[column for column in FACT_COLUMNS if column in present])


def partition_by_pickup_month(facts: DataFrame) -> DataFrame:
    """The facts as they are stored: with the ``pickup_month`` that partitions them, and each file in order of time.

    Without the shuffle every task would write a file for every month. Adaptive execution splits the large months.
    """
    dated = facts.withColumn(PICKUP_MONTH, month_start("pickup_datetime"))
    return dated.hint("rebalance", PICKUP_MONTH).sortWithinPartitions(
        PICKUP_MONTH, "pickup_datetime"
    )


def filter_by_pickup_period(facts: DataFrame, period: Period) -> DataFrame:
    """The facts of a period. Of stored ones, other months are never opened."""
    if PICKUP_MONTH in facts.columns:
        facts = facts.filter(
            (F.col(PICKUP_MONTH) >= period.start.replace(day=1))
            & (F.col(PICKUP_MONTH) < period.end)
        )
    return facts.filter(period.holds())


def build_fhv_trip_dimension(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips between known zones, with zone names and the calendar fields of the pickup."""
    placed = join_zones(
        staged,
        zones.fillna({"zone": MISSING_ZONE_NAME}),
        ("pulocationid", "dolocationid"),
    )
    return placed.selectExpr(*FHV.schema.names, *ZONE_COLUMNS, *CALENDAR_FIELDS)


def union_cab_and_fhv_trips(facts: DataFrame, fhv_trips: DataFrame) -> DataFrame:
    """Cab and for-hire trips together, in the columns that both have."""
    for_hire = fhv_trips.withColumnsRenamed(
        {"pulocationid": ROUTE_KEY[0], "dolocationid": ROUTE_KEY[1]}
    ).withColumn("service_type", F.lit(FHV.service_type))
    shared = sorted(set(facts.columns) & set(for_hire.columns))
    return facts.selectExpr(*shared).unionByName(for_hire.selectExpr(*shared))
