"""Arithmetic on local timestamps.

All timestamps are ``timestamp_ntz``. Nothing here converts to a zoned timestamp (``date_trunc`` and
``timestampdiff`` would), so results do not depend on the session's time zone or on daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.text import matches_fully

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Using 0001-01-01 as the epoch keeps offsets non-negative, so truncation is equivalent to flooring.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_second_index(ts_col: str) -> Column:
    """Convert a timestamp column to seconds since the origin, rounded down."""
    return F.expr(f"cast({ts_col} - {_ORIGIN} AS bigint)")


def to_nearest_second_index(ts_col: str) -> Column:
    """Convert a timestamp column to seconds since the origin, rounded half to even."""
    rounding_offset = f"if(second({ts_col}) % 2 = 0, INTERVAL '0.499999' SECOND, INTERVAL '0.5' SECOND)"
    return F.expr(f"cast({ts_col} - {_ORIGIN} + {rounding_offset} AS bigint)")


def to_period_index(ts_col: str, period_seconds: int) -> Column:
    """Return the index of the minute, hour, day or other fixed-length period that contains the timestamp."""
    return F.expr(f"cast({ts_col} - {_ORIGIN} AS bigint) div {period_seconds}")


def second_index_to_timestamp(second_index: Column) -> Column:
    """Convert seconds since the origin to a timestamp."""
    return F.expr(_ORIGIN) + second_index.cast("interval second")


def start_of_hour(ts_col: str) -> Column:
    return second_index_to_timestamp(to_period_index(ts_col, HOUR) * HOUR)


def explode_periods(start_col: str, end_col: str, period_seconds: int) -> Column:
    """Explode the inclusive range between two timestamp columns into one row per overlapping period index."""
    return F.explode(
        F.sequence(
            to_period_index(start_col, period_seconds),
            to_period_index(end_col, period_seconds),
        )
    )


def combine_date_and_time(date_col: str, time_col: str) -> Column:
    """Combine a date and an ``H:mm`` or ``HH:mm`` time into a timestamp; return null for any other time format."""
    timestamp = F.expr(
        f"try_cast(concat(cast({date_col} AS string), ' ', {time_col}) AS timestamp_ntz)"
    )
    return F.when(matches_fully(time_col, r"(?:[01]?\d|2[0-3]):[0-5]\d"), timestamp)
