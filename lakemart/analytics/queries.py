"""Entry points that run each analytics query on the Bronze tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import (
    baskets,
    buyers,
    facts,
    fulfilment,
    places,
    sales,
    sellers,
)
from lakemart.catalog import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from lakemart.plans.gold import write_table
from lakemart.sources.lake import Lake
from lakemart.sources.tables import BronzeTables, read_keyed_tables


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table to the Gold layer of a temporary lake and read it back."""
    inputs = read_keyed_tables(
        spark, data_dir, ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS
    )
    facts_df = facts.order_facts(*inputs)
    return write_table(
        Lake.temporary(spark), "order_facts", facts_df, csv_twin=False
    ).rows


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and revenue share per product category, using English names."""
    inputs = read_keyed_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, CATEGORIES)
    return sales.revenue_by_category_month(*inputs)


def revenue_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, persons and revenue by zip prefix, city and state, with a grand total."""
    return sales.revenue_rollup_by_place(
        *read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill published daily revenue and add a moving average, running total and prior-year value."""
    tables = BronzeTables(spark, data_dir)
    return sales.revenue_trend(tables.conformed(ITEMS), tables.conformed(ORDERS))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.top_products_per_category(
        *read_keyed_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes at 80% and 95% of cumulative revenue."""
    return sales.classify_products_abc(
        *read_keyed_tables(spark, data_dir, ITEMS, ORDERS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, late delivery rate and average review score per seller."""
    return sellers.seller_scorecard(
        *read_keyed_tables(spark, data_dir, ITEMS, ORDERS, REVIEWS, SELLERS)
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, freight and delivery performance between each pair of states."""
    return sellers.shipping_lanes(
        *read_keyed_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear together in at least two orders."""
    return baskets.find_co_purchased_pairs(BronzeTables(spark, data_dir).typed(ITEMS))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(BronzeTables(spark, data_dir).typed(ITEMS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's recency, frequency and spend from 1 to 5."""
    inputs = read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    return buyers.compute_rfm_scores(buyers.aggregate_buyer_totals(*inputs))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return buyers.cohort_retention(
        *read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids that resolve to the same buyer through shared accounts."""
    return buyers.resolve_identities(BronzeTables(spark, data_dir).typed(CUSTOMERS))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    return fulfilment.review_score_by_delay(
        *read_keyed_tables(spark, data_dir, ORDERS, REVIEWS)
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 approval, handling, transit and total times per state."""
    return fulfilment.compute_stage_duration_stats(
        *read_keyed_tables(spark, data_dir, ORDERS, CUSTOMERS)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders at the end of each day."""
    return fulfilment.open_order_backlog(BronzeTables(spark, data_dir).typed(ORDERS))


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one coordinate pair, city and state per zip prefix from noisy geolocation points."""
    return places.compute_zip_locations(
        BronzeTables(spark, data_dir).typed(GEOLOCATION)
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, delivery time and late rate by 250 km seller-to-customer distance band."""
    inputs = read_keyed_tables(
        spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return places.delivery_by_distance(*inputs)


def sellers_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers within 50 km of each customer zip prefix, with the distance to the nearest."""
    inputs = read_keyed_tables(spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION)
    return places.count_sellers_within_radius(*inputs)
