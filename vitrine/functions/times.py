"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_seconds,
    weekday,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_div(unix_seconds(timestamp), HOUR)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the date is out of range."""
    return date_from_unix_date(floor_div(seconds, DAY).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(unix_seconds(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))
