"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from mashtun.functions.numbers import floor_div

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch, matching `unix_micros`."""
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def start_of_day(date: Column) -> Column:
    """Return midnight UTC on the given date."""
    return timestamp_micros(unix_date(date).cast("long") * MICROS_PER_DAY)


def date_stamp(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as YYYYMMDD, as used in directory names."""
    return replace(utc_date(timestamp).cast("string"), lit("-"))


def window_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window containing a timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(minutes * MICROS_PER_MINUTE)))


def period_stamp(timestamp: Column | str, hours: int) -> Column:
    """Format the UTC start of the `hours`-hour window containing a timestamp as YYYYMMDDHH."""
    start = window_start(timestamp, hours * 60)
    hour = pmod(floor_div(unix_micros(start), 60 * MICROS_PER_MINUTE), lit(24))
    return concat(date_stamp(start), lpad(hour.cast("string"), 2, "0"))
