"""Conversions between epoch seconds, UTC dates and ISO 8601 strings.

Spark's ``to_date`` and ``date_format`` depend on the session time zone. These expressions use
epoch values instead, so a job produces the same dates wherever it runs.
"""

import datetime
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# Epoch seconds beyond this overflow a Spark timestamp.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


class DayBasis(StrEnum):
    """Whether rows are assigned to dates in UTC or local time.

    The stored table uses ``UTC``. The feed timestamps each day's sun times at local midnight,
    which east of UTC falls on the previous UTC date. Hourly readings there are therefore joined to
    the next day's sunrise and most daylight is lost. ``LOCAL`` avoids this by adding each row's
    ``utc_offset_seconds``, treating a missing offset as 0.
    """

    UTC = "utc"
    LOCAL = "local"

    def clock(self, epoch: str) -> str:
        """Return SQL for the epoch seconds, shifted by the row's UTC offset if the basis is ``LOCAL``."""
        return (
            epoch
            if self is DayBasis.UTC
            else f"({epoch} + coalesce(utc_offset_seconds, 0D))"
        )


def utc_date(epoch: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(try_cast(floor(({epoch}) / {DAY}) AS int))")


def date_for_basis(basis: DayBasis) -> Column:
    """Convert the ``time`` column to a date using the given day basis."""
    return utc_date(DayBasis(basis).clock("time"))


def timestamp_to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(f"unix_seconds({timestamp})")


def hour_of_day(epoch: str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.expr(f"cast(pmod({epoch}, {DAY}) / {HOUR} AS int)")


def epoch_to_timestamp(epoch: str) -> Column:
    """Convert epoch seconds to a timestamp, or NULL if out of range."""
    return F.expr(f"timestamp_seconds({_valid_epoch_sql(epoch)})")


def epoch_to_iso(epoch: str) -> Column:
    """Format epoch seconds as an ISO 8601 UTC string, such as ``2024-12-01T06:05:00Z``."""
    timestamp_ntz_sql = f"timestampadd(SECOND, {_valid_epoch_sql(epoch)}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(f"replace(cast({timestamp_ntz_sql} AS string), ' ', 'T') || 'Z'")


def timestamp_to_iso(timestamp: str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, truncated to seconds."""
    return epoch_to_iso(f"unix_seconds({timestamp})")


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 string that includes a time zone into a timestamp."""
    return F.expr(f"try_cast({text} AS timestamp)")


def parse_date(text: str) -> Column:
    """Parse a strict year-month-day string into a date, or NULL if invalid. Leading zeros are optional."""
    column = F.expr(text)
    return F.when(
        column.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        column.try_cast("date"),
    )


def month_bounds(month: datetime.date) -> tuple[datetime.datetime, datetime.datetime]:
    """Return the UTC start of the month and of the next month. Literal bounds allow predicate pushdown."""
    start = datetime.datetime(month.year, month.month, 1, tzinfo=datetime.UTC)
    return start, (start + datetime.timedelta(days=31)).replace(day=1)


def _valid_epoch_sql(epoch: str) -> str:
    return f"CASE WHEN {epoch} > -{_MAX_EPOCH_SECONDS} AND {epoch} < {_MAX_EPOCH_SECONDS} THEN {epoch} END"
