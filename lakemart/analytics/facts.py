"""Denormalized order fact table for BI tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.money import exact, total
from lakemart.marts.measures import (
    aggregate_order_scores,
    with_delivery_metrics,
    with_item_total,
    with_purchase_day,
)
from lakemart.operators.combine import join_dimension


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one row per order with customer attributes, delivery metrics and child table totals.

    Items, payments and reviews are each pre-aggregated to one row per order, which prevents join
    fan-out and lets the three joins share the same partitioning.
    """
    item_totals = (
        with_item_total(items)
        .groupBy("order_id")
        .agg(
            expr("count(*) AS item_count"),
            expr("count(DISTINCT seller_id) AS seller_count"),
            total("item_total").alias("revenue"),
        )
    )
    payments_by_order = payments.withColumn("paid", exact("payment_value")).groupBy(
        "order_id"
    )
    facts = (
        with_delivery_metrics(with_purchase_day(orders))
        .join(item_totals, "order_id", "left")
        .join(payments_by_order.agg(total("paid").alias("paid")), "order_id", "left")
        .join(aggregate_order_scores(reviews), "order_id", "left")
    )
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    return join_dimension(facts, buyers, "customer_id", "left").selectExpr(
        "order_id",
        "order_purchase_date",
        "order_status",
        "customer_unique_id",
        "customer_state",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("item_count", "seller_count", "revenue", "paid")
        ),
        "points / scored AS avg_review_score",
        "delivery_days",
        "is_late",
    )
