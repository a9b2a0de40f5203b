"""View models defined as SQL over named tables so they can be stored in a catalog.

The queries are built from the same column expressions as their DataFrame equivalents.
"""

from __future__ import annotations

from fareline.feeds import FHV, LOCATION_COLUMNS, Feed
from fareline.models.core import (
    CALENDAR_FIELDS,
    MISSING_ZONE_NAME,
    TRIP_ENDS,
    UNKNOWN_BOROUGH,
)
from fareline.models.staging import (
    DEDUP_ORDER,
    STAGED_COLUMNS,
    TEST_RUN_ROWS,
    TRIP_KEY,
    comparable_sql,
    keyed_select_exprs,
    staged_column_sql,
)


def cab_staging_view(source: str, feed: Feed, test_run: bool = False) -> str:
    """Return the SQL equivalent of ``stage_cab_trips`` for a source table."""
    key_cols = ", ".join(TRIP_KEY)
    order_exprs = ", ".join(
        f"{comparable_sql(column)} AS {column}" for column in DEDUP_ORDER
    )
    keyed_sql = f"SELECT {', '.join(keyed_select_exprs(feed))} FROM {source} WHERE {feed.sender} IS NOT NULL"
    dedup_sql = f"SELECT {key_cols}, max(struct({order_exprs})) AS winner FROM ({keyed_sql}) GROUP BY {key_cols}"
    select_exprs = ", ".join(
        f"{staged_column_sql(column)} AS {column}" for column in STAGED_COLUMNS
    )
    staged_sql = (
        f"SELECT {select_exprs} FROM (SELECT {key_cols}, winner.* FROM ({dedup_sql}))"
    )
    return f"{staged_sql} LIMIT {TEST_RUN_ROWS}" if test_run else staged_sql


def fhv_staging_view(source: str) -> str:
    """Return the SQL equivalent of ``stage_fhv_trips`` for a source table."""
    return f"SELECT {', '.join(FHV.schema.names)} FROM {source} WHERE {FHV.sender} IS NOT NULL"


def fhv_dimension_view(staged: str, zones: str) -> str:
    """Return the SQL equivalent of ``build_fhv_trip_dimension`` for a staging view and a zone table."""
    zone_exprs = ", ".join(
        f"{end}.borough AS {end}_borough, coalesce({end}.zone, '{MISSING_ZONE_NAME}') AS {end}_zone"
        for end in TRIP_ENDS
    )
    joins = " ".join(
        f"JOIN {zones} {end} ON {end}.locationid = trip.{column} AND {end}.borough != '{UNKNOWN_BOROUGH}'"
        for end, column in zip(TRIP_ENDS, LOCATION_COLUMNS, strict=True)
    )
    return f"SELECT trip.*, {zone_exprs}, {', '.join(CALENDAR_FIELDS)} FROM {staged} trip {joins}"
