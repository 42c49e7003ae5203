"""Approximate reports computed from the Bronze tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import CUSTOMERS, ITEMS, ORDERS
from lakemart.sketches import distributions, persons
from lakemart.sources.lake import Lake
from lakemart.sources.tables import BronzeTables, read_keyed_tables


def approx_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct persons per state and overall."""
    return persons.persons_by_state(BronzeTables(spark, data_dir).typed(CUSTOMERS))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and all-time buyers from daily sketches stored in a temporary lake."""
    sketches_df = persons.daily_buyer_sketches(
        *read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS)
    )
    stored_sketches = (
        Lake.temporary(spark).gold("daily_buyer_sketches").write(sketches_df)
    )
    return persons.active_persons(stored_sketches.rows)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per month and overall."""
    return distributions.delivery_quantiles(
        BronzeTables(spark, data_dir).conformed(ORDERS)
    )


def frequent_products_and_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products and sellers by share of item rows."""
    return distributions.frequent_ids(BronzeTables(spark, data_dir).typed(ITEMS))
