"""Date and time arithmetic on timezone-naive timestamps.

Trip timestamps have no time zone. These helpers never convert them to instants, so results do not depend on
the session time zone or its daylight-saving gaps.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_FROM_YEAR_ONE_TO_1970 = (date(1970, 1, 1) - date.min).days * 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Dates are interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp column to seconds since the Unix epoch, floored to the whole second."""
    # ``unix_timestamp`` truncates toward zero, which rounds up before 1970. Counting from year 1 avoids this.
    return F.expr(
        f"if({column} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({column}),"
        f" cast({column} - TIMESTAMP_NTZ '0001-01-01' AS bigint) - {_SECONDS_FROM_YEAR_ONE_TO_1970})"
    )


def duration_seconds(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Count the second boundaries between two timestamps: 00.9 to 01.1 is 1. Negative if ``end`` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def month_start(column: str = "pickup_datetime") -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def iso_weekday(column: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(column) + 1


def month_range(first: date, last: date) -> list[date]:
    """Return the start date of each month from ``first`` to ``last``, inclusive."""
    start, stop = (day.year * 12 + day.month - 1 for day in (first, last))
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, stop + 1)]


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def years(cls, first: int, last: int | None = None) -> Period:
        """Create a period covering one calendar year, or the years ``first`` to ``last``, inclusive."""
        return cls(date(first, 1, 1), date((last or first) + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering one calendar month."""
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    def holds(self, column: str = "pickup_datetime") -> Column:
        """Check whether a timestamp is in the period. Compares the column directly to allow predicate pushdown."""
        return F.expr(
            f"{column} >= TIMESTAMP_NTZ '{self.start}' AND {column} < TIMESTAMP_NTZ '{self.end}'"
        )

    def days(self) -> Column:
        """Return an array of every date in the period."""
        return F.sequence(F.lit(self.start), F.lit(self.end - timedelta(days=1)))


REPORTED_YEARS = Period.years(2019, 2020)
