"""Order-level data quality checks on keys, timestamps and payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, ORDERS
from lakemart.functions.money import sum_as_cents
from lakemart.marts.measures import aggregate_order_totals
from lakemart.operators.conform import snapshot, typed
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import materialize
from lakemart.sources.snapshots import Snapshot

# Maps each rule name to its violation condition on typed orders. The window only finds duplicate
# IDs that differ in whitespace padding, since the snapshot already removes exact duplicates.
ORDER_RULES = {
    "no_order_id": "coalesce(order_id, '') = ''",
    "no_customer_id": "coalesce(customer_id, '') = ''",
    "repeated_id": f"""order_id IS NOT NULL
        AND row_number() OVER (PARTITION BY order_id ORDER BY {", ".join(ARRIVAL_ORDER_COLUMNS)}) > 1""",
    "no_purchase_time": "order_purchase_timestamp IS NULL",
    "times_backwards": """order_approved_at < order_purchase_timestamp
        OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
        OR order_delivered_customer_date < greatest(order_purchase_timestamp, order_approved_at)
        OR order_delivered_customer_date < order_delivered_carrier_date""",
    "no_delivery_time": "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
}


def quarantine_orders(lake: Lake, bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed orders by :data:`ORDER_RULES`, and return both outputs read from storage.

    Valid orders are written with typed columns. Invalid orders are quarantined in raw form, with
    their lineage and every rule they violate.
    """
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in ORDER_RULES.items()
    )
    with_raw_df = snapshot(bronze_df, ORDERS).selectExpr("*", "struct(*) AS raw")
    checked_df = typed(with_raw_df, ORDERS).selectExpr(
        "*", f"concat_ws(',', {violations_sql}) AS reasons"
    )
    checked_df = materialize(
        checked_df.withColumn("raw", expr("if(reasons = '', NULL, raw)"))
    )
    dfs_by_target = {
        lake.cleaned("orders_trusted"): checked_df.filter("reasons = ''").drop(
            "raw", "reasons"
        ),
        Snapshot(lake.quarantine("orders")): checked_df.filter("reasons <> ''").select(
            "raw.*", "reasons"
        ),
    }
    valid_output, rejected_output = run_concurrently(
        lake.spark, lambda target: target.write(dfs_by_target[target]), dfs_by_target
    )
    return valid_output.rows, rejected_output.rows


def count_status_transitions(order_versions_df: DataFrame) -> DataFrame:
    """Count orders by their first and latest ingested status, including unchanged orders.

    Expects all typed order rows. The marts keep each order's first version, so ``is_stale`` rows
    count the orders whose status in the marts is outdated.
    """
    version_sql = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)}, order_status)"
    return (
        order_versions_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr(f"min({version_sql}).order_status AS first_status"),
            expr(f"max({version_sql}).order_status AS latest_status"),
        )
        .groupBy("first_status", "latest_status")
        .agg(expr("count(*) AS orders"))
        .selectExpr("*", "first_status IS DISTINCT FROM latest_status AS is_stale")
    )


def find_payment_mismatches(
    orders_df: DataFrame, items_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return deduplicated orders with no items, no payments, or mismatched totals in cents."""
    billed_df = aggregate_order_totals(items_df).selectExpr(
        "order_id", "revenue_cents AS billed_cents"
    )
    paid_df = (
        payments_df.withColumn("paid", sum_as_cents("payment_value"))
        .groupBy("order_id")
        .agg(expr("coalesce(sum(paid), 0) AS paid_cents"))
    )
    return (
        orders_df.select("order_id")
        .join(billed_df, "order_id", "left")
        .join(paid_df, "order_id", "left")
        .selectExpr(
            "*",
            "paid_cents - billed_cents AS gap_cents",
            """CASE WHEN billed_cents IS NULL THEN 'no_items'
                    WHEN paid_cents IS NULL THEN 'no_payments'
                    WHEN paid_cents < billed_cents THEN 'underpaid'
                    WHEN paid_cents > billed_cents THEN 'overpaid' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )
