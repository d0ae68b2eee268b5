"""UTC time arithmetic. All functions use epoch offsets, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Bucket a timestamp into slots of `slot_seconds` and return the slot index, counted from the epoch."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp for a slot index from `time_slot`."""
    return timestamp_seconds(slot * slot_seconds)


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_slot(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return floor(micros_between(start, end) / MICROS_PER_SECOND)


def follows_within(start: Column | str, end: Column | str, max_seconds: int) -> Column:
    """Check whether `end` is at most `max_seconds` after `start`, with microsecond precision."""
    return micros_between(start, end) <= max_seconds * MICROS_PER_SECOND


def delivery_deadline(day: Column | str) -> Column:
    """Return the delivery deadline for a day's data: 01:00 UTC the next day."""
    return timestamp_seconds(
        unix_date(day).cast("long") * SECONDS_PER_DAY
        + (SECONDS_PER_DAY + SECONDS_PER_HOUR)
    )
