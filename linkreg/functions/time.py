"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(c) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no time-zone shifts)."""
    c = F.col(c) if isinstance(c, str) else c
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    return (micros(end) - micros(start)) / F.lit(1e6)
