"""Compute marts directly from a directory of Bronze tables, without publishing them."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, ROW_ID_COLUMN, REVIEWS
from lakemart.marts import delivery, measures, orders, revenue, states
from lakemart.sources.tables import BronzeTables


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orders behind the order marts, with purchase date and delivery metrics."""
    typed = BronzeTables(spark, data_dir).conformed(ORDERS)
    return measures.with_delivery_metrics(measures.with_purchase_day(typed)).selectExpr(
        ROW_ID_COLUMN,
        *ORDERS.columns,
        "order_purchase_date",
        "delivery_days",
        "is_late"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from order purchase dates."""
    return orders.dim_date(BronzeTables(spark, data_dir).conformed(ORDERS))


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase date and status."""
    return orders.orders_by_day(BronzeTables(spark, data_dir).conformed(ORDERS))


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of orders per status."""
    return orders.order_status_share(BronzeTables(spark, data_dir).conformed(ORDERS))


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall delivery count, duration and lateness KPIs."""
    return delivery.delivery_kpis(BronzeTables(spark, data_dir).conformed(ORDERS))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price plus freight per purchase date."""
    tables = BronzeTables(spark, data_dir)
    return revenue.revenue_by_day(tables.conformed(ITEMS), tables.conformed(ORDERS))


def aov_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per purchase date."""
    tables = BronzeTables(spark, data_dir)
    return revenue.aov_by_day(tables.conformed(ITEMS), tables.conformed(ORDERS))


def payment_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per purchase date and payment type."""
    tables = BronzeTables(spark, data_dir)
    return revenue.payment_mix_by_day(
        tables.conformed(PAYMENTS), tables.conformed(ORDERS)
    )


def review_score_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review score per purchase date."""
    tables = BronzeTables(spark, data_dir)
    return orders.review_score_by_day(
        tables.conformed(REVIEWS), tables.conformed(ORDERS)
    )


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique customers with an account in each state."""
    return states.customers_by_state(BronzeTables(spark, data_dir).conformed(CUSTOMERS))


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per customer state."""
    tables = BronzeTables(spark, data_dir)
    return states.orders_by_state(tables.conformed(ORDERS), tables.conformed(CUSTOMERS))


def delivery_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery count, mean duration and late rate per state."""
    tables = BronzeTables(spark, data_dir)
    return states.delivery_kpis_by_state(
        tables.conformed(ORDERS), tables.conformed(CUSTOMERS)
    )
