"""Staging models: standardize raw feed types and column names, and deduplicate cab trips by vendor and pickup time."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.feeds import FHV, Feed
from fareline.functions.numbers import amount_sql, comparable_amount_sql, integer_sql
from fareline.functions.text import payment_label_sql, surrogate_key_sql
from fareline.operators.combine import union_all
from fareline.operators.ranking import keep_greatest

TEST_RUN_ROWS = 100

# Natural key of a trip within a service, most selective column first.
TRIP_KEY = ("pickup_datetime", "vendorid")
SERVICE_TRIP_KEY = (*TRIP_KEY, "service_type")

TRIP_DETAIL_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
)
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
)
PAYMENT_COLUMNS = (
    *CHARGE_COLUMNS,
    "total_amount",
    "payment_type",
    "payment_type_description",
)
_ID_COLUMNS = ("vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid")
STAGED_COLUMNS = ("tripid", *_ID_COLUMNS, *TRIP_DETAIL_COLUMNS, *PAYMENT_COLUMNS)

_AMOUNT_COLUMNS = ("trip_distance", *CHARGE_COLUMNS, "total_amount")
_INTEGER_COLUMNS = (*_ID_COLUMNS, "passenger_count", "trip_type")
_DERIVED_COLUMNS = ("tripid", "payment_type_description")

# Deduplication keeps the row with the highest total per key. The other columns break ties, so the
# result is deterministic regardless of row order or partitioning.
DEDUP_ORDER = (
    "total_amount",
    *(
        c
        for c in STAGED_COLUMNS
        if c not in (*TRIP_KEY, *_DERIVED_COLUMNS, "total_amount")
    ),
)

# Defaults for feeds that lack these columns: yellow cabs are street-hail only and have no e-hail fee.
_COLUMN_DEFAULTS = {"trip_type": "1D", "ehail_fee": "0D"}


def stage_cab_trips(
    raw_df: DataFrame,
    feed: Feed,
    columns: Sequence[str] = STAGED_COLUMNS,
    *,
    test_run: bool = False,
) -> DataFrame:
    """Stage green or yellow trips.

    Selecting fewer ``columns`` returns the same trips but reads and shuffles less data. ``test_run``
    limits the output to ``TEST_RUN_ROWS`` arbitrary rows for quick model testing.
    """
    staged_df = finish_staging(
        deduplicate_trips(
            select_keyed_rows(raw_df, feed), TRIP_KEY, get_tiebreak_columns(columns)
        ),
        columns,
    )
    return staged_df.limit(TEST_RUN_ROWS) if test_run else staged_df


def stage_services(
    raw_by_feed: Mapping[Feed, DataFrame],
    columns: Sequence[str] = STAGED_COLUMNS,
    doubles: Collection[str] = (),
) -> DataFrame:
    """Stage multiple cab feeds in a single balanced shuffle, tagging each row with its ``service_type``."""
    deduplicated_df = deduplicate_trips(
        union_keyed_rows(raw_by_feed), SERVICE_TRIP_KEY, get_tiebreak_columns(columns)
    )
    return finish_staging(deduplicated_df, [*columns, "service_type"], doubles)


def stage_fhv_trips(raw_df: DataFrame) -> DataFrame:
    """Stage for-hire trips: drop rows with a null dispatching base and select the schema columns unchanged."""
    return raw_df.filter(F.col(FHV.sender).isNotNull()).select(*FHV.schema.names)


def get_tiebreak_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest prefix of ``DEDUP_ORDER`` that covers ``columns``.

    Rows that tie on this prefix match in every requested column, so later tie-breakers need not be read.
    The optimizer cannot prune them itself, because it retains every column used in the comparison.
    """
    required = {
        "payment_type" if column == "payment_type_description" else column
        for column in columns
    }
    return DEDUP_ORDER[
        : max(
            (
                index
                for index, column in enumerate(DEDUP_ORDER, 1)
                if column in required
            ),
            default=0,
        )
    ]


def select_keyed_rows(
    raw_df: DataFrame, feed: Feed, carried: Sequence[str] = ()
) -> DataFrame:
    """Select rows with a non-null vendor under their staging column names, keeping duplicates.

    Only the key and dropoff time are cast at this step. ``carried`` columns pass through unchanged.
    """
    return raw_df.filter(f"{feed.sender} IS NOT NULL").selectExpr(
        *keyed_select_exprs(feed), *carried
    )


def keyed_select_exprs(feed: Feed) -> list[str]:
    """Return the SQL select expressions for ``select_keyed_rows``."""
    source_exprs = {
        "vendorid": integer_sql("vendorid"),
        "pickup_datetime": f"cast({feed.pickup} AS timestamp_ntz)",
        "dropoff_datetime": f"cast({feed.dropoff} AS timestamp_ntz)",
        "pickup_locationid": "pulocationid",
        "dropoff_locationid": "dolocationid",
        **{
            column: value
            for column, value in _COLUMN_DEFAULTS.items()
            if column not in feed.schema.names
        },
    }
    return [
        f"{source_exprs.get(column, column)} AS {column}"
        for column in (*TRIP_KEY, *DEDUP_ORDER)
    ]


def union_keyed_rows(
    raw_by_feed: Mapping[Feed, DataFrame], carried: Sequence[str] = ()
) -> DataFrame:
    """Union the keyed rows of multiple cab feeds."""
    return union_services(
        {
            feed: select_keyed_rows(raw_df, feed, carried)
            for feed, raw_df in raw_by_feed.items()
        }
    )


def comparable(column: str) -> Column:
    """Normalize a keyed-row column for comparing duplicates: codes become integers and amounts remain doubles."""
    return F.expr(comparable_sql(column))


def comparable_sql(column: str) -> str:
    """Return the SQL expression for ``comparable``."""
    if column in _AMOUNT_COLUMNS:
        return comparable_amount_sql(column)
    if column in _INTEGER_COLUMNS:
        return integer_sql(column)
    if column == "payment_type":
        return f"coalesce({integer_sql(column)}, 0)"
    return column


def deduplicate_trips(
    keyed_df: DataFrame, keys: Sequence[str], preference: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Keep the greatest row per key by the ``preference`` columns, with values normalized by ``comparable``."""
    return keep_greatest(keyed_df, keys, preference, read_as=comparable)


def union_services(rows: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union feeds with the same schema, tagging each row with its feed's ``service_type``."""
    return union_all(
        feed_df.withColumn("service_type", F.lit(feed.service_type))
        for feed, feed_df in rows.items()
    )


def finish_staging(
    rows: DataFrame,
    columns: Sequence[str] = STAGED_COLUMNS,
    doubles: Collection[str] = (),
) -> DataFrame:
    """Convert deduplicated rows to the staging schema: cast amounts to decimal and add the trip id and payment label.

    Amounts listed in ``doubles`` remain the double nearest to their decimal value, for callers that do not sum them.
    """
    return rows.selectExpr(
        *[
            name if name in doubles else f"{staged_column_sql(name)} AS {name}"
            for name in columns
        ]
    )


def staged_column_sql(column: str) -> str:
    """Return the SQL expression that derives a staged column from deduplicated rows."""
    if column == "tripid":
        return surrogate_key_sql("vendorid", "pickup_datetime")
    if column == "payment_type_description":
        return payment_label_sql("payment_type")
    return amount_sql(column) if column in _AMOUNT_COLUMNS else column
