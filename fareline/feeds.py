"""Declared schemas and month ranges for the three trip feeds, plus the zone lookup schema."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fareline.functions.times import month_range

_NUMBER = DoubleType()
_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

FILE_MONTH = StructField("file_month", DateType())
ISSUE_NO = StructField("issue_no", IntegerType())
LOCATION_COLUMNS = ("pulocationid", "dolocationid")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """Schema and metadata for a feed of monthly trip files.

    ``sender`` is the column identifying the reporting vendor or base; rows missing it are excluded from all models.
    ``spellings`` lists source column names whose case may differ from the declared schema.
    """

    name: str
    service_type: str
    schema: StructType
    sender: str
    pickup: str
    dropoff: str
    first_month: date
    last_month: date
    spellings: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """Name of the feed's source table."""
        return f"{self.name}_trips"

    @property
    def months(self) -> list[date]:
        """Start date of each month for which a file is expected."""
        return month_range(self.first_month, self.last_month)

    @property
    def table_columns(self) -> list[str]:
        """Source table column names: the declared columns plus ``file_month``."""
        return [*self.schema.names, FILE_MONTH.name]

    @property
    def published_schema(self) -> StructType:
        """Typical source file schema, with location IDs stored as integers."""
        return _build_schema(
            **{
                f.name: _ID if f.name in LOCATION_COLUMNS else f.dataType
                for f in self.schema
            }
        )

    def spelled(self, *column_names: str) -> Feed:
        """Return a copy of the feed that accepts additional column name case variants, such as ``Airport_fee``."""
        return replace(self, spellings=(*self.spellings, *column_names))

    def with_charges(self, *charges: str) -> Feed:
        """Return a copy of the feed with additional amount columns in its schema."""
        return replace(
            self,
            schema=StructType(
                [*self.schema, *_build_schema(**dict.fromkeys(charges, _NUMBER))]
            ),
        )

    def lacking_keys(self, columns: Collection[str]) -> list[str]:
        """Return the key columns (``sender``, ``pickup``) missing from ``columns``. All models require both."""
        return [name for name in (self.sender, self.pickup) if name not in columns]


# Column names that are mixed case in the source files.
_CAB_SOURCE_COLUMN_NAMES = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
_FHV_SOURCE_COLUMN_NAMES = (
    "dropOff_datetime",
    "PUlocationID",
    "DOlocationID",
    "SR_Flag",
    "Affiliated_base_number",
)

# Each feed's schema follows the column order of its source files.
YELLOW = Feed(
    name="yellow",
    service_type="Yellow",
    schema=_build_schema(
        vendorid=_NUMBER,
        tpep_pickup_datetime=_TIME,
        tpep_dropoff_datetime=_TIME,
        passenger_count=_NUMBER,
        trip_distance=_NUMBER,
        ratecodeid=_NUMBER,
        store_and_fwd_flag=_TEXT,
        pulocationid=_NUMBER,
        dolocationid=_NUMBER,
        payment_type=_NUMBER,
        fare_amount=_NUMBER,
        extra=_NUMBER,
        mta_tax=_NUMBER,
        tip_amount=_NUMBER,
        tolls_amount=_NUMBER,
        improvement_surcharge=_NUMBER,
        total_amount=_NUMBER,
        congestion_surcharge=_NUMBER,
        airport_fee=_NUMBER,
    ),
    sender="vendorid",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    first_month=date(2019, 1, 1),
    last_month=date(2020, 12, 1),
    spellings=_CAB_SOURCE_COLUMN_NAMES,
)

GREEN = Feed(
    name="green",
    service_type="Green",
    schema=_build_schema(
        vendorid=_NUMBER,
        lpep_pickup_datetime=_TIME,
        lpep_dropoff_datetime=_TIME,
        store_and_fwd_flag=_TEXT,
        ratecodeid=_NUMBER,
        pulocationid=_NUMBER,
        dolocationid=_NUMBER,
        passenger_count=_NUMBER,
        trip_distance=_NUMBER,
        fare_amount=_NUMBER,
        extra=_NUMBER,
        mta_tax=_NUMBER,
        tip_amount=_NUMBER,
        tolls_amount=_NUMBER,
        ehail_fee=_NUMBER,
        improvement_surcharge=_NUMBER,
        total_amount=_NUMBER,
        payment_type=_NUMBER,
        trip_type=_NUMBER,
        congestion_surcharge=_NUMBER,
    ),
    sender="vendorid",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    first_month=date(2019, 1, 1),
    last_month=date(2020, 12, 1),
    spellings=_CAB_SOURCE_COLUMN_NAMES,
)

FHV = Feed(
    name="fhv",
    service_type="FHV",
    schema=_build_schema(
        dispatching_base_num=_TEXT,
        pickup_datetime=_TIME,
        dropoff_datetime=_TIME,
        pulocationid=_ID,
        dolocationid=_ID,
        sr_flag=_ID,
        affiliated_base_number=_TEXT,
    ),
    sender="dispatching_base_num",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    first_month=date(2019, 1, 1),
    last_month=date(2019, 12, 1),
    spellings=_FHV_SOURCE_COLUMN_NAMES,
)

CAB_FEEDS = (YELLOW, GREEN)
FEEDS = (YELLOW, GREEN, FHV)

ZONES_TABLE = "taxi_zones"
ZONES_SCHEMA = StructType(
    [
        StructField(
            "locationid",
            _ID,
            metadata={"comment": "Id that trips use, also for unknown places"},
        ),
        StructField(
            "borough", _TEXT, metadata={"comment": "Borough of the zone, or Unknown"}
        ),
        StructField(
            "zone",
            _TEXT,
            metadata={"comment": "Name of the zone; several ids can share one"},
        ),
        StructField(
            "service_zone",
            _TEXT,
            metadata={"comment": "Which kind of cab serves the zone"},
        ),
    ]
)
