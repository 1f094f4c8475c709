"""Date expressions for timestamps in epoch seconds.

Values are computed from days since the epoch, so dates are in UTC and names are in English
regardless of the session's time zone and locale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, get, lit, weekday

SECONDS_PER_DAY = 86_400
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# 1970-01-04, in days since the Unix epoch.
_FIRST_SUNDAY = 3


def utc_date(seconds: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def weekday_name(seconds: Column) -> Column:
    """Return the timestamp's full weekday name, such as ``Monday``."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(utc_date(seconds)))


def nearest_sunday(seconds: Column) -> Column:
    """Return the date of the nearest Sunday midnight. Wednesday noon rounds up."""
    weeks = floor((seconds / SECONDS_PER_DAY - _FIRST_SUNDAY + 3.5) / 7)
    return date_from_unix_date((weeks * 7 + _FIRST_SUNDAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as a long, since subtracting 32-bit timestamps can overflow."""
    return end.cast("long") - start.cast("long")
