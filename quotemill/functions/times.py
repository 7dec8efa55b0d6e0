"""Conversions between epoch milliseconds and UTC ``TIMESTAMP_NTZ`` values.

No conversion goes through a time-zone-aware timestamp, so the session time zone has no effect.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    timestamp_add,
    try_subtract,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Range of a 64-bit microsecond timestamp in epoch milliseconds, starting at its first whole minute.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1_000
MIN_TIMESTAMP_MS = -(MAX_TIMESTAMP_MS - MAX_TIMESTAMP_MS % MINUTE_MS)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Floor an integer, positive or negative, to a multiple of ``step``; null on overflow."""
    value = col(value) if isinstance(value, str) else value
    return try_subtract(value, pmod(value, lit(step)))


def fits_timestamp(ms: Column | str) -> Column:
    """Return whether epoch milliseconds are in timestamp range. Epoch nanoseconds exceed it."""
    return (col(ms) if isinstance(ms, str) else ms).between(
        MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
    )


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null if out of range."""
    return when(fits_timestamp(ms), timestamp_add("MILLISECOND", ms, expr(_EPOCH)))


def ms_to_date(ms_col: str) -> Column:
    """Convert an epoch-millisecond column to a UTC date."""
    return expr(f"date_from_unix_date(int(floor(`{ms_col}` / {DAY_MS})))")


def timestamp_to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to epoch microseconds."""
    return expr(f"(`{timestamp_col}` - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def timestamp_to_ms(timestamp_col: str) -> Column:
    """Convert a timestamp column to epoch milliseconds, rounding down."""
    return call_function(
        "div", floor_to(timestamp_to_micros(timestamp_col), 1_000), lit(1_000)
    )


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` (default: now) as a timestamp literal shared by all rows of a run.

    A naive ``run_time`` is interpreted as UTC.
    """
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    return lit(run_time.isoformat()).cast("timestamp_ntz")
