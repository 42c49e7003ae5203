"""Seller and shipping lane performance metrics.

Items are pre-aggregated to one row per order and seller, or per order and lane. This weights orders
equally in every rate, regardless of unit count, and avoids a distinct count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.money import exact, total
from lakemart.functions.times import weighted_mean_days
from lakemart.marts.measures import (
    aggregate_order_scores,
    with_delivery_metrics,
    with_item_total,
)
from lakemart.operators.combine import join_dimension


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute each seller's sales, plus the late rate and average review score of its orders."""
    shipments = (
        with_item_total(items)
        .filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(expr("count(*) AS units"), expr("sum(item_total) AS revenue"))
    )
    order_metrics = with_delivery_metrics(orders).join(
        aggregate_order_scores(reviews), "order_id", "left"
    )
    seller_metrics = (
        join_dimension(shipments, order_metrics, "order_id")
        .groupBy("seller_id")
        .agg(
            expr("sum(units) AS units"),
            total("revenue").alias("revenue"),
            expr("count(*) AS orders"),
            expr("count(is_late) AS delivered_orders"),
            expr("avg(int(is_late)) AS late_rate"),
            expr("sum(points) / sum(scored) AS avg_review_score"),
        )
    )
    metric_cols = seller_metrics.drop("seller_id").columns
    return seller_metrics.join(sellers, "seller_id", "left").selectExpr(
        "seller_id", "seller_state", *metric_cols
    )


def shipping_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute volume, freight and delivery metrics by seller and customer state, including nulls."""
    shipments = (
        join_dimension(
            items, sellers.select("seller_id", "seller_state"), "seller_id", "left"
        )
        .withColumn("freight", exact("freight_value"))
        .groupBy("order_id", "seller_state")
        .agg(expr("count(*) AS units"), expr("sum(freight) AS freight"))
    )
    customer_states = customers.select("customer_id", "customer_state")
    destinations = join_dimension(
        with_delivery_metrics(orders), customer_states, "customer_id", "left"
    )
    return (
        shipments.join(destinations, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            expr("sum(units) AS units"),
            total("freight").alias("freight"),
            expr("count(*) AS orders"),
            expr("count(is_late) AS delivered_orders"),
            weighted_mean_days("delivery_seconds").alias("avg_delivery_days"),
            expr("avg(int(is_late)) AS late_rate"),
        )
    )
