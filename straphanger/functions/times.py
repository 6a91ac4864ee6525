"""Expressions for local timestamps and time-of-day strings.

Timestamps are timezone-naive. Nothing here converts through the session time zone, so a stop call
at 02:30 stays at 02:30 even on the night daylight saving time starts in that zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from straphanger.functions.parsing import regexp_full_match

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "[0-9]{2}:[0-5][0-9]:[0-5][0-9]"


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return F.when(
        regexp_full_match(text, f"{DATE_PATTERN} {CLOCK_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(regexp_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date as used in file names, returning null if invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, parse_date(iso_date))


def clock_seconds(clock: Column) -> Column:
    """Convert ``HH:mm:ss`` to seconds since midnight, or null if invalid. Hours may exceed 23."""
    hours, minutes, seconds = (
        clock.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        regexp_full_match(clock, CLOCK_PATTERN),
        hours * HOUR + minutes * MINUTE + seconds,
    )


def clock_difference(earlier: Column, later: Column) -> Column:
    """Return the shortest signed difference in seconds between two times of day, modulo 24 hours.

    After midnight some buses continue from hour 24 and others reset to 00; both are handled alike.
    """
    half_day = DAY // 2
    return (
        F.pmod(clock_seconds(later) - clock_seconds(earlier) + half_day, DAY) - half_day
    )


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add ``seconds`` to a timestamp."""
    return time + F.make_dt_interval(secs=seconds)


def anchor_time_of_day(day: Column, clock: Column) -> Column:
    """Combine ``day`` and a time of day into a timestamp. Hours above 23 roll into the next day."""
    return add_seconds(day.cast("timestamp_ntz"), clock_seconds(clock))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the number of whole seconds from ``earlier`` to ``later``."""
    return (later - earlier).cast("bigint")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_seconds(time: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 in local time."""
    return seconds_between(_epoch(), time)


def from_seconds(seconds: Column) -> Column:
    """Convert local epoch seconds to a timestamp. The inverse of :func:`to_seconds`."""
    return add_seconds(_epoch(), seconds)


def floor_time(time: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds``."""
    return from_seconds(F.floor(to_seconds(time) / interval_seconds) * interval_seconds)


def time_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return time.cast("string").substr(1, 19)


def clock_label(time: Column) -> Column:
    """Format a timestamp as 24-hour ``HH:mm``, truncating the seconds."""
    return time.cast("string").substr(12, 5)


def strip_seconds(clock: Column) -> Column:
    """Truncate an ``HH:mm:ss`` string to ``HH:mm``."""
    return clock.substr(1, 5)


def service_date_label(day: Column) -> Column:
    """A date for display, such as ``Fri 02 Feb 2024``."""
    return F.date_format(day, "EEE dd MMM yyyy")


def day_type(day: Column) -> Column:
    """Return ``weekend`` for Saturday and Sunday, otherwise ``weekday``."""
    return F.when(F.weekday(day) >= 5, "weekend").otherwise("weekday")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
