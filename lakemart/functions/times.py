"""Timestamp arithmetic that is independent of the session time zone and daylight saving (DST)."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the two time zone conversions of ``F.lit``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the exact seconds between two naive timestamps; negative if ``end`` is earlier.

    Uses subtraction because ``timestampdiff`` is off by an hour for timestamps that fall in a
    DST gap of the session time zone.
    """
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def seconds_to_days(seconds: str) -> Column:
    """Convert seconds to fractional days."""
    return expr(f"double({seconds}) / {SECONDS_PER_DAY}")


def weighted_mean_days(seconds: str, weight: str = "1") -> Column:
    """Aggregate non-null durations into a weighted mean in days; null if there are none."""
    total_weight = f"sum(if({seconds} IS NULL, NULL, {weight}))"
    return expr(
        f"double(sum({seconds} * {weight})) / {total_weight} / {SECONDS_PER_DAY}"
    )
