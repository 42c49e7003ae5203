"""Delivery time and on-time performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.times import seconds_to_days, weighted_mean_days
from lakemart.marts.measures import delivered
from lakemart.operators.quantiles import MEDIAN, values_at_positions

# Rank durations in successively finer buckets: hour, second, then microsecond.
DURATION_BUCKET_SECONDS = (3600, 1)


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Summarize delivered orders in one row: count, mean and exact median days, and lateness.

    The totals and the median reuse a single shuffle of the duration counts.
    """
    duration_counts = delivered(orders).groupBy("delivery_seconds", "is_late").count()
    median = values_at_positions(
        duration_counts,
        [],
        "delivery_seconds",
        {"median": MEDIAN},
        DURATION_BUCKET_SECONDS,
    )
    totals = duration_counts.agg(
        expr("coalesce(sum(count), 0) AS delivered_orders"),
        weighted_mean_days("delivery_seconds", weight="count").alias(
            "avg_delivery_days"
        ),
        expr("coalesce(sum(count) FILTER (WHERE is_late), 0) AS late_orders"),
    )
    return totals.select(
        "delivered_orders",
        "avg_delivery_days",
        median.select(seconds_to_days("median")).scalar().alias("median_delivery_days"),
        "late_orders",
        expr("try_divide(late_orders, delivered_orders) AS late_rate"),
    )
