"""Approximate quantiles and heavy hitters in a single pass with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.marts.measures import delivered

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# This many counters keeps the error of each count below 0.1% of the total row count.
MAX_TRACKED_IDS = 4_000

# Midway between 0.25% and 0.5%, with a margin larger than the count error: every ID with at least
# 0.5% of the rows is reported, and none with less than 0.25%.
MIN_FREQUENT_SHARE = 0.00375


def delivery_quantiles(orders_df: DataFrame) -> DataFrame:
    """Estimate quantiles of delivery days per purchase month and overall (null month)."""
    percentiles_sql = ", ".join(map(str, QUANTILES.values()))
    return (
        delivered(orders_df)
        .selectExpr(
            "trunc(date(order_purchase_timestamp), 'month') AS purchase_month",
            "delivery_days",
        )
        .rollup("purchase_month")
        .agg(
            expr("count(*) AS delivered_orders"),
            expr(
                f"percentile_approx(delivery_days, array({percentiles_sql}), {RANK_ACCURACY}) AS days"
            ),
        )
        .filter("delivered_orders > 0")
        .selectExpr(
            "purchase_month",
            "delivered_orders",
            *(f"days[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_ids(items_df: DataFrame) -> DataFrame:
    """Return products and sellers in roughly 0.4% or more of item rows, with estimated counts."""
    top_k = int(1 / MIN_FREQUENT_SHARE) * 2
    return (
        items_df.selectExpr(
            "stack(2, 'product', product_id, 'seller', seller_id) AS (kind, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("kind")
        .agg(
            expr("count(*) AS total_rows"),
            expr(f"approx_top_k(id, {top_k}, {MAX_TRACKED_IDS}) AS top"),
        )
        .selectExpr("kind", "total_rows", "inline(top) AS (id, rows_estimate)")
        .filter(f"rows_estimate >= total_rows * {MIN_FREQUENT_SHARE}")
        .select("kind", "id", "total_rows", "rows_estimate")
    )
