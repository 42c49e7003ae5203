"""Approximate distinct person counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lakemart.analytics.buyers import PERSON_KEY, map_accounts_to_persons
from lakemart.marts.measures import filter_dated_orders
from lakemart.operators.combine import join_dimension

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

ACTIVE_WINDOW_DAYS = 30


def persons_by_state(customers_df: DataFrame) -> DataFrame:
    """Estimate distinct persons per state and across all states (null state)."""
    state_sketches_df = (
        customers_df.filter("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(_person_sketch_agg())
    )
    overall_sketch_df = state_sketches_df.selectExpr(
        "string(NULL) AS customer_state", "hll_union_agg(persons) AS persons"
    )
    return state_sketches_df.unionByName(overall_sketch_df).selectExpr(
        "customer_state", "hll_sketch_estimate(persons) AS customers_estimate"
    )


def daily_buyer_sketches(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated tables into exact order counts and buyer sketches by purchase date."""
    return (
        join_dimension(
            filter_dated_orders(orders_df),
            map_accounts_to_persons(customers_df),
            "customer_id",
        )
        .groupBy("order_purchase_date")
        .agg(expr("count(*) AS orders"), _person_sketch_agg())
    )


def active_persons(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyers.

    Only the sketches are read. Merging them counts each person once per period.
    """

    def build_estimate_sql(lookback: str) -> str:
        window = f"ORDER BY unix_date(order_purchase_date) RANGE {lookback} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(persons) OVER ({window}))"

    return daily_sketches_df.selectExpr(
        "order_purchase_date",
        "orders",
        "hll_sketch_estimate(persons) AS persons_1d",
        f"{build_estimate_sql(str(ACTIVE_WINDOW_DAYS - 1))} AS persons_{ACTIVE_WINDOW_DAYS}d",
        f"{build_estimate_sql('UNBOUNDED')} AS persons_to_date",
    )


def _person_sketch_agg() -> Column:
    # The sketch ignores empty strings, which are valid IDs here; the prefix ensures they count.
    return expr(f"hll_sketch_agg('#' || {PERSON_KEY}, {HLL_PRECISION}) AS persons")
