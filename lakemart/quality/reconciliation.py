"""Reconciliation checks between the published marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.operators.combine import union_by_name
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake


class ReconciliationCheck(NamedTuple):
    """A check that the right mart's total is at most the left's, or equal to it if ``exact``."""

    left: str
    right: str
    exact: bool = False


CHECKS = {
    "dated_orders": ReconciliationCheck("order_status_share", "orders_by_day"),
    "located_orders": ReconciliationCheck("order_status_share", "orders_by_state"),
    "located_deliveries": ReconciliationCheck(
        "delivery_kpis", "delivery_kpis_by_state"
    ),
    "revenue_days": ReconciliationCheck("dim_date", "revenue_by_day"),
    "review_days": ReconciliationCheck("dim_date", "review_score_by_day"),
    "aov_days": ReconciliationCheck("revenue_by_day", "aov_by_day", exact=True),
}

# SQL expression for each row's contribution to its mart's total.
ROW_WEIGHTS = {
    "order_status_share": "orders_count",
    "orders_by_day": "orders_count",
    "orders_by_state": "orders_count",
    "delivery_kpis": "delivered_orders",
    "delivery_kpis_by_state": "delivered_orders",
    "dim_date": "1L",
    "revenue_by_day": "1L",
    "review_score_by_day": "1L",
    "aov_by_day": "1L",
}


def reconcile_marts(lake: Lake) -> DataFrame:
    """Run :data:`CHECKS` on the stored marts and write the results. Failed checks do not raise."""

    def read_row_weights(mart: str) -> DataFrame:
        return (
            lake.gold(mart)
            .read()
            .selectExpr(f"'{mart}' AS mart", f"{ROW_WEIGHTS[mart]} AS weight")
        )

    totals_df = union_by_name(
        run_concurrently(lake.spark, read_row_weights, ROW_WEIGHTS)
    ).agg(
        *(
            expr(f"coalesce(sum(weight) FILTER (WHERE mart = '{mart}'), 0) AS {mart}")
            for mart in ROW_WEIGHTS
        )
    )
    stack_args = ", ".join(
        f"'{name}', {check.left}, {check.right}, {check.exact}"
        for name, check in CHECKS.items()
    )
    results_df = totals_df.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, left_total, right_total, exact)"
    ).selectExpr(
        "check_name",
        "left_total",
        "right_total",
        "left_total - right_total AS gap",
        "if(exact, gap = 0, gap >= 0) AS passed",
    )
    return lake.audit("mart_reconciliation").write(results_df).rows
