"""Order volume, date dimension and review score marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from lakemart.marts.measures import (
    filter_dated_orders,
    select_order_dates,
    aggregate_order_scores,
)


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per purchase date. ``week`` is the ISO week; ``weekday`` is 0 for Monday."""
    dates = (
        filter_dated_orders(orders).selectExpr("order_purchase_date AS date").distinct()
    )
    return dates.selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "weekofyear(date) AS week",
        "weekday(date) AS weekday",
    ).orderBy("date")


def orders_by_day(orders: DataFrame) -> DataFrame:
    """Count order rows per purchase date and status, excluding rows where either is null."""
    return (
        filter_dated_orders(orders)
        .filter("order_status IS NOT NULL")
        .groupBy("order_purchase_date", "order_status")
        .agg(expr("count(*) AS orders_count"))
        .orderBy("order_purchase_date", "order_status")
    )


def order_status_share(orders: DataFrame) -> DataFrame:
    """Compute the count and share of orders per status, including the null status."""
    counts = orders.groupBy("order_status").agg(expr("count(*) AS orders_count"))
    total_orders = counts.selectExpr("sum(orders_count)").scalar()
    shares = counts.withColumn("orders_share", col("orders_count") / total_orders)
    return shares.orderBy(desc("orders_count"), "order_status")


def review_score_by_day(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Average the non-null review scores by order purchase date."""
    return (
        aggregate_order_scores(reviews)
        .join(select_order_dates(orders), "order_id")
        .groupBy("order_purchase_date")
        .agg(expr("sum(points) / sum(scored) AS avg_review_score"))
        .orderBy("order_purchase_date")
    )
