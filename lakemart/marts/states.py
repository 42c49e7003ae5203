"""Customers, orders and deliveries per customer state."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, expr

from lakemart.functions.times import seconds_to_days
from lakemart.marts.measures import delivered

_DISTINCT_ORDERS = "sum(own_orders) + count(DISTINCT shared_id)"


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Count unique customers per state. A customer counts in every state they appear in."""
    return (
        customers.filter("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(expr("count(DISTINCT customer_unique_id) AS customers_count"))
        .orderBy(desc("customers_count"), "customer_state")
    )


def orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct orders per state. An account's orders count in every state it appears in."""
    return (
        _group_accounts_by_state(orders.select("order_id", "customer_id"), customers)
        .agg(expr(f"{_DISTINCT_ORDERS} AS orders_count"))
        .orderBy(desc("orders_count"), "customer_state")
    )


def delivery_kpis_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute distinct delivered orders, mean delivery days and late rate per state.

    Both averages weight each order by its number of matching customer rows, including duplicates.
    The order count is unweighted.
    """
    deliveries = delivered(orders).selectExpr(
        "order_id",
        "customer_id",
        "1 AS rows",
        "delivery_seconds",
        "int(is_late) AS late",
    )
    avg_seconds_sql = (
        "double(sum(delivery_seconds * copies)) / sum(double(rows) * copies)"
    )
    return (
        _group_accounts_by_state(deliveries, customers)
        .agg(
            expr(f"{_DISTINCT_ORDERS} AS delivered_orders"),
            seconds_to_days(avg_seconds_sql).alias("avg_delivery_days"),
            expr(
                "sum(double(late) * copies) / sum(double(rows) * copies) AS late_rate"
            ),
        )
        .orderBy(desc("delivered_orders"), "customer_state")
    )


def _group_accounts_by_state(orders: DataFrame, customers: DataFrame) -> GroupedData:
    """Group per-account order totals by state, with the customer row count as ``copies``.

    Both sides are pre-aggregated to avoid join fan-out for accounts with many orders and many
    customer rows. Per-account counts are additive only for order ids that belong to one account.
    The rare id that appears under several accounts with different padding is passed through as
    ``shared_id`` for a distinct count.
    """
    measure_columns = orders.drop("order_id", "customer_id").columns
    window_prefix = "OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST"
    full_window = (
        f"{window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    account_totals = (
        orders.selectExpr(
            "*",
            f"row_number() {window_prefix}) = 1 AS is_first",
            f"min(customer_id) {full_window} <> max(customer_id) {full_window} AS is_shared",
        )
        .groupBy("customer_id", expr("if(is_shared, order_id, NULL) AS shared_id"))
        .agg(
            expr(
                "count(order_id) FILTER (WHERE is_first AND NOT is_shared) AS own_orders"
            ),
            *(expr(f"sum({name}) AS {name}") for name in measure_columns),
        )
    )
    account_states = (
        customers.filter("customer_state IS NOT NULL")
        .groupBy("customer_id", "customer_state")
        .agg(expr("count(*) AS copies"))
    )
    return account_totals.join(account_states, "customer_id").groupBy("customer_state")
