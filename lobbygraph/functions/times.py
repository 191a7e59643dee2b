"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
HOURS_PER_DAY = 24


def epoch_hour(timestamp: Column) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_HOUR), lit(MICROS_PER_HOUR)
    )


def epoch_day(timestamp: Column) -> Column:
    """Convert ``timestamp`` to UTC days since the Unix epoch, rounded down."""
    return floor(epoch_hour(timestamp) / HOURS_PER_DAY)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of the given epoch hour."""
    return timestamp_micros(hour * MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
