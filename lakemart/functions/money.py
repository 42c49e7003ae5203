"""Deterministic arithmetic for monetary amounts.

Floating-point sums depend on the order of addition, which varies with partitioning, retries and
batch boundaries. Amounts are therefore summed as decimals and cast to double at the end, so
reruns, incremental refreshes and streaming jobs all produce bit-identical results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EXACT_DECIMAL_TYPE = "decimal(28, 12)"


def exact(*names: str) -> Column:
    """Sum the columns row-wise as decimals; null if any value is null."""
    return expr(
        " + ".join(f"try_cast({name} AS {_EXACT_DECIMAL_TYPE})" for name in names)
    )


def sum_as_cents(*names: str) -> Column:
    """Convert each column to cents, rounding half away from zero, and sum them row-wise."""
    return expr(
        " + ".join(
            f"bigint(try_cast({name} AS decimal(18, 2)) * 100)" for name in names
        )
    )


def total(name: str) -> Column:
    """Sum decimal amounts across rows and cast to double; 0 if there are no non-null values."""
    return expr(f"coalesce(double(sum({name})), 0)")


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two amounts; null if the denominator rounds to zero cents."""
    return expr(
        f"if(round({denominator}, 2) = 0, NULL, double({numerator}) / double({denominator}))"
    )
