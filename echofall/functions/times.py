"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    window,
)

from echofall.functions.numeric import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes} MINUTES")


def floor_time(time: Column | str, step_minutes: int) -> Column:
    """Round a timestamp down to the start of its ``step_minutes`` window.

    This uses a tumbling window, so only one is allowed per projection and rows with a null
    timestamp are dropped.
    """
    return window(as_column(time), f"{step_minutes} minutes")["start"]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a microsecond-precision decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, for range frames and numeric time formats."""
    return (as_column(time) - expr(_EPOCH)).cast("bigint")


def utc_to_timestamp(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks support."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), time))


def timestamp_to_utc(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def format_iso_seconds(time: Column | str) -> Column:
    """Format a timestamp like ``2022-03-04T05:06:07``, truncating fractional seconds."""
    return translate(substring_index(as_column(time).cast("string"), ".", 1), " ", "T")


def format_compact_time(time: Column | str) -> Column:
    """Format a timestamp like ``20220304T050607`` for use in paths, keeping fractional seconds."""
    return translate(as_column(time).cast("string"), " -:", "T")
