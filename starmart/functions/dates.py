"""Timestamp parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, to_column
from starmart.functions.text import extract_padded

# Years 1678..2261; the range excludes sentinel dates such as 0001-01-01 and 9999-12-31.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
# Group 1 is the local timestamp, group 2 the UTC offset. A date-only value can't have a time zone.
_ISO_TIME = rf"({_YEAR}-\d\d-\d\d(?:[T ]{_TIME_OF_DAY}|(?![Z+-])))(?:Z|({_OFFSET}))?"

EARLIEST_DAY = date(1677, 12, 31)
"""The earliest UTC date that a parsed timestamp can have."""


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp as a UTC ``timestamp_ntz``; return null for anything else.

    The time defaults to midnight and the zone to UTC. The regex is applied first because a cast
    alone would accept ``2025``, ``2025-3-1`` or a time-only value, which it assigns today's date.
    """
    local_ts = extract_padded(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    # An offset requires a sign after the date, so skip the second regex match when there is none.
    has_sign = to_column(text).contains("+") | (
        F.locate("-", text, len("YYYY-MM-DD") + 1) > 0
    )
    offset = F.when(
        has_sign, extract_padded(text, _ISO_TIME, 2).cast("interval hour to minute")
    )
    return local_ts - F.coalesce(offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE"))


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return to_column(timestamp).cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a ``YYYYMMDD`` integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def calendar_attributes(day: ColumnOrName, *names: str) -> list[Column]:
    """Return the named date parts. ``week`` is the ISO week, but ``year`` is the calendar year."""
    parts = {
        "year": F.year(day).cast("smallint"),
        "month": F.month(day).cast("tinyint"),
        "day": F.dayofmonth(day).cast("tinyint"),
        "week": F.weekofyear(day).cast("smallint"),
        "weekday_name": F.date_format(to_column(day).cast("timestamp_ntz"), "EEEE"),
    }
    return [parts[name].alias(name) for name in names]


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given year and month, or null if the month is invalid."""
    return F.when(to_column(month).between(1, 12), F.make_date(year, month, F.lit(1)))


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, for month arithmetic, comparisons and ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a :func:`month_index` back to the first day of that month."""
    index = to_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))
