"""Backfill point-in-time metrics from historical data."""

from pyspark.sql import DataFrame

from lakemart.catalog import ORDERS
from lakemart.functions.times import SECONDS_PER_DAY
from lakemart.marts.measures import delivered
from lakemart.operators.combine import sum_by_key
from lakemart.operators.conform import conformed


def delivery_kpis_as_of(history_df: DataFrame) -> DataFrame:
    """Compute cumulative delivery KPIs as of the end of each order ingestion date.

    Later loads never change an order's first record. This allows aggregating orders by first
    ingestion date and taking running totals, instead of rebuilding once per day.
    """
    as_of_date_sql = "date(ingestion_timestamp) AS as_of_date"
    deliveries_df = delivered(conformed(history_df, ORDERS)).selectExpr(
        as_of_date_sql,
        "1 AS delivered_orders",
        "delivery_seconds",
        "int(is_late) AS late_orders",
    )
    daily_df = sum_by_key(
        [history_df.selectExpr(as_of_date_sql), deliveries_df], ["as_of_date"]
    )
    running_totals = (
        f"coalesce(sum({name}) OVER (ORDER BY as_of_date), 0) AS {name}"
        for name in ("delivered_orders", "delivery_seconds", "late_orders")
    )
    delivery_days_sql = f"double(delivery_seconds) / {SECONDS_PER_DAY}"
    return daily_df.selectExpr("as_of_date", *running_totals).selectExpr(
        "as_of_date",
        "delivered_orders",
        f"try_divide({delivery_days_sql}, delivered_orders) AS avg_delivery_days",
        "late_orders",
        "try_divide(late_orders, delivered_orders) AS late_rate",
    )
