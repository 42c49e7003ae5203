"""Deduplication by key and arrival order.

Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each map
task emits at most one row per key, so even a key with a billion duplicates reaches its reducer as
one row per map task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS

# Cast to string to support dates outside the range of Python's date type.
ARRIVAL_DAY = "string(ingestion_date)"


def filter_by_arrival_days(df: DataFrame, days: Collection[str | None]) -> DataFrame:
    """Filter to rows whose ``ARRIVAL_DAY`` is in ``days``, pruning all other partitions."""
    arrival_day = expr(ARRIVAL_DAY)
    matches_day = arrival_day.isin([day for day in days if day is not None])
    return df.filter(
        matches_day | arrival_day.isNull() if None in days else matches_day
    )


def get_earliest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest record for each key. Null is treated as a regular key value."""
    return get_first_row_per_key(df, key, ARRIVAL_ORDER_COLUMNS)


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key. Null is treated as a regular key value."""
    return get_first_row_per_key(
        df, key, [f"{name} DESC" for name in ARRIVAL_ORDER_COLUMNS]
    )


def get_first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the SQL expressions in ``order_by``."""
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")
