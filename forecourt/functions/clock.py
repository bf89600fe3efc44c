"""Date and time bucket expressions. All use UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant, which allows scan pruning."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY))


def is_in_dates(column: str, dates: Sequence[date]) -> Column:
    """Check whether a date column is in ``dates``. Uses SQL literals to avoid Julian/Gregorian calendar shifts."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({literals})") if dates else lit(False)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its ``bucket_seconds``-long time bucket."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(bucket_seconds)))


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit("unknown"))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two gives the calendar months between their dates."""
    return year(date_col) * 12 + month(date_col)


def day_suffix(date_col: Column | str) -> Column:
    """Format a date as a daily table name suffix: unpadded day, month and year, such as ``3_6_2024``."""
    return date_format(date_col, "d_M_yyyy")
