"""Row-level measures, defined once and shared by marts, analyses and streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.money import sum_as_cents, exact
from lakemart.functions.times import elapsed_seconds, seconds_to_days

# Reviews at or below this score count as complaints.
LOW_SCORE_THRESHOLD = 2

# SQL predicate for orders whose status is null or does not rule out delivery.
NOT_ABANDONED = "coalesce(order_status NOT IN ('canceled', 'out_of_stock'), true)"


def with_purchase_day(orders: DataFrame) -> DataFrame:
    """Add ``order_purchase_date``, the day on which the order was placed."""
    return orders.withColumn(
        "order_purchase_date", expr("date(order_purchase_timestamp)")
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Add ``order_purchase_date`` and drop orders where it is null."""
    return with_purchase_day(orders).filter("order_purchase_date IS NOT NULL")


def select_order_dates(orders: DataFrame) -> DataFrame:
    """Select the id and purchase date of each dated order, for joining to other tables."""
    return filter_dated_orders(orders).selectExpr("order_id", "order_purchase_date")


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add ``delivery_seconds``, ``delivery_days`` and ``is_late``.

    All three are null unless the order has both a purchase and a delivery time. An order is late
    if it was delivered strictly after its estimate, so one without an estimate is not late.
    """
    seconds = elapsed_seconds(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    is_late_sql = (
        "coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)"
    )
    return orders.withColumn("delivery_seconds", seconds).withColumns(
        {
            "delivery_days": seconds_to_days("delivery_seconds"),
            "is_late": expr(f"if(delivery_seconds IS NULL, NULL, {is_late_sql})"),
        }
    )


def delivered(orders: DataFrame) -> DataFrame:
    """Return orders with both a purchase and a delivery timestamp, regardless of status."""
    return with_delivery_metrics(orders).filter("delivery_seconds IS NOT NULL")


def with_item_total(items: DataFrame) -> DataFrame:
    """Add price plus freight as an exact ``item_total`` and in cents as ``item_cents``.

    A null price or freight makes the total null, but a column missing from the schema counts as 0.
    """
    amounts = [
        name for name in ("price", "freight_value") if name in items.columns
    ] or ["0"]
    return items.withColumns(
        {"item_total": exact(*amounts), "item_cents": sum_as_cents(*amounts)}
    )


def aggregate_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate ``units``, exact ``revenue`` and ``revenue_cents`` per order id.

    Pre-aggregating items before joining to orders shuffles one row per order per task, regardless
    of how many items an order has.
    """
    return (
        with_item_total(items)
        .groupBy("order_id")
        .agg(
            expr("count(*) AS units"),
            expr("coalesce(sum(item_total), 0) AS revenue"),
            expr("coalesce(sum(item_cents), 0) AS revenue_cents"),
        )
    )


def aggregate_order_scores(reviews: DataFrame) -> DataFrame:
    """Aggregate review scores per order id, dropping orders without any score.

    ``scored`` is the number of scores, ``points`` their sum and ``low`` the number of low scores.
    """
    return (
        reviews.groupBy("order_id")
        .agg(
            expr("count(review_score) AS scored"),
            expr("sum(review_score) AS points"),
            expr(f"count_if(review_score <= {LOW_SCORE_THRESHOLD}) AS low"),
        )
        .filter("scored > 0")
    )
