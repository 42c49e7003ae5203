"""Entry points that train and apply the models on the Bronze tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics.buyers import aggregate_buyer_totals
from lakemart.analytics.sales import aggregate_daily_state_revenue
from lakemart.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    MARKETING,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from lakemart.models import attribution, delivery, forecast, recommendations, segments
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import read_keyed_tables

# Exclusive end date of the training period for the predictive models.
CUTOFF = date(2022, 9, 1)

_DELIVERY_INPUTS = (ORDERS, CUSTOMERS, ITEMS, SELLERS, PRODUCTS, GEOLOCATION)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict late-delivery probability at purchase time for orders on or after the cutoff."""
    features = delivery.build_delivery_features(
        *read_keyed_tables(spark, data_dir, *_DELIVERY_INPUTS), cutoff
    )
    return delivery.predict_lateness(features, delivery.train_late_model(features))


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return actual and predicted delivery days for orders on or after the cutoff."""
    features = delivery.build_delivery_features(
        *read_keyed_tables(spark, data_dir, *_DELIVERY_INPUTS), cutoff
    )
    return delivery.predict_delivery_days(features, delivery.train_days_model(features))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's recency, order count, spend and segment (one of five clusters)."""
    buyers = aggregate_buyer_totals(
        *read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    )
    return segments.segment_customers(buyers)


def revenue_forecast_by_state(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual revenue per state for the 28 days starting at the cutoff."""
    daily_revenue = aggregate_daily_state_revenue(
        *read_keyed_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS)
    )
    return forecast.forecast_revenue(materialize(daily_revenue), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the top ten unpurchased products to each person who bought before the cutoff."""
    inputs = read_keyed_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, PRODUCTS)
    return recommendations.recommend_products(
        recommendations.get_purchases_before(*inputs, cutoff)
    )


def marketing_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily revenue attributable to each marketing channel."""
    marketing, *sales_tables = read_keyed_tables(
        spark, data_dir, MARKETING, ITEMS, ORDERS, CUSTOMERS
    )
    spend = attribution.aggregate_campaign_spend(marketing)
    return attribution.attribute_revenue(
        spend, aggregate_daily_state_revenue(*sales_tables)
    )
