"""Timestamp arithmetic, formatting and parsing that do not depend on the session time zone.

A *local time* is a ``timestamp_ntz``, as in security events. An *instant* is a ``timestamp``, as
in topic records, and is always interpreted in UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    hour,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    replace,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from watchweir.functions.numbers import floor_div
from watchweir.functions.text import matches_fully

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def epoch_micros(dt: datetime) -> int:
    """Convert a Python datetime to epoch microseconds, treating naive datetimes as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def local_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def local_micros(column: str) -> Column:
    """Convert a local time to epoch microseconds."""
    return call_function("div", col(column) - expr(_LOCAL_EPOCH), expr(_MICROSECOND))


def local_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a local time."""
    return expr(_LOCAL_EPOCH) + expr(_MICROSECOND) * micros


def truncate_to_local_hour(column: str) -> Column:
    """Truncate a local time to the hour."""
    return col(column).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def utc_epoch_hour(instant: Column | str) -> Column:
    """Convert an instant to whole hours since the Unix epoch."""
    return floor_div(unix_micros(instant), HOUR)


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate an instant to the hour in UTC."""
    return timestamp_micros(utc_epoch_hour(instant) * HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(floor_div(unix_micros(instant), DAY).cast("int"))


def format_local_time(local_time: Column) -> Column:
    """Format a local time as ``2025-06-29 08:05:09``, dropping fractional seconds."""
    return substring_index(local_time.cast("string"), ".", 1)


def format_instant(instant: Column) -> Column:
    """Format an instant as ``2025-06-29T08:05:09.120Z``, truncated to milliseconds."""
    datetime_str = format_local_time(local_from_micros(unix_micros(instant)))
    millis = lpad(pmod(unix_millis(instant), lit(1000)).cast("string"), 3, "0")
    return concat(replace(datetime_str, lit(" "), lit("T")), lit("."), millis, lit("Z"))


def parse_local_time(text: Column) -> Column:
    """Parse the output of :func:`format_local_time`; return null for other formats and invalid timestamps."""
    return when(
        matches_fully(text, f"{_DATE_PATTERN} {_CLOCK_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse the output of :func:`format_instant`; return null for other formats and invalid timestamps."""
    return when(
        matches_fully(text, rf"{_DATE_PATTERN}T{_CLOCK_PATTERN}\.\d{{3}}Z"),
        text.try_cast("timestamp"),
    )
