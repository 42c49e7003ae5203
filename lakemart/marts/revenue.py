"""Revenue, order value and payments per purchase date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.money import exact
from lakemart.marts.measures import select_order_dates, aggregate_order_totals


def aggregate_daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum ``units`` and exact ``revenue`` per purchase date, unsorted, dropping orphaned items."""
    return (
        aggregate_order_totals(items)
        .join(select_order_dates(orders), "order_id")
        .groupBy("order_purchase_date")
        .agg(expr("sum(units) AS units"), expr("sum(revenue) AS revenue"))
    )


def revenue_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum item price plus freight by order purchase date."""
    return (
        aggregate_daily_sales(items, orders)
        .selectExpr("order_purchase_date", "double(revenue) AS revenue")
        .orderBy("order_purchase_date")
    )


def aov_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the average order value for each day with revenue.

    The denominator counts all distinct orders of the day, including canceled orders and orders
    without items. A left join computes it in the same pass as the revenue.
    """
    return (
        select_order_dates(orders)
        .join(aggregate_order_totals(items), "order_id", "left")
        .groupBy("order_purchase_date")
        .agg(
            expr("double(sum(revenue)) AS revenue"),
            expr("count(DISTINCT order_id) AS orders"),
        )
        .filter("revenue IS NOT NULL")
        .selectExpr("*", "try_divide(revenue, orders) AS aov")
        .orderBy("order_purchase_date")
    )


def aggregate_daily_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum the exact amount ``paid`` per purchase date and non-null payment type, unsorted."""
    per_order = (
        payments.filter("payment_type IS NOT NULL")
        .withColumn("paid", exact("payment_value"))
        .groupBy("order_id", "payment_type")
        .agg(expr("coalesce(sum(paid), 0) AS paid"))
    )
    return (
        per_order.join(select_order_dates(orders), "order_id")
        .groupBy("order_purchase_date", "payment_type")
        .agg(expr("sum(paid) AS paid"))
    )


def payment_mix_by_day(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum payments by order purchase date and payment type."""
    return (
        aggregate_daily_payments(payments, orders)
        .selectExpr(
            "order_purchase_date", "payment_type", "double(paid) AS payment_value_sum"
        )
        .orderBy("order_purchase_date", "payment_type")
    )
