"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_HOUR = 3600
_DAY = 24 * _HOUR


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / _HOUR) * _HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(floor(unix_seconds(instant) / _DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(instant), "month")


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year as an integer."""
    return year(utc_day(instant))
