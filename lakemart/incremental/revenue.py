"""Incremental refresh of daily revenue for the days affected by new or late-arriving rows."""

from pyspark.sql import DataFrame

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, ITEMS, ORDERS
from lakemart.functions.text import strip
from lakemart.incremental.increments import Increment
from lakemart.marts.revenue import aggregate_daily_sales
from lakemart.operators.combine import sum_by_key, prefilter_by_key, union_by_name
from lakemart.operators.conform import conformed, snapshot, typed
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import ScratchTables
from lakemart.sources.versions import Version, VersionedTable

DATE_COLUMN = "order_purchase_date"


def refreshed_revenue(lake: Lake) -> VersionedTable:
    """Return the table of units and exact revenue per purchase date."""
    return lake.live("revenue_by_day", (DATE_COLUMN,), alive="units > 0")


def refresh_revenue(lake: Lake) -> Version:
    """Add sales completed by unmerged loads to the daily totals, upserting only affected days.

    A sale is complete once both its item and its order have arrived, so new sales are the new
    items of any order plus the pending items of new orders. If a backdated order supersedes one
    already counted, the superseded order's sales are reversed. Amounts are exact, so the result
    equals a full rebuild. The history is scanned, but only matching rows are parsed and shuffled.
    """
    table = refreshed_revenue(lake)
    increment = Increment.of(lake, table, [ITEMS, ORDERS])
    if not increment.is_due:
        return increment.stored
    new_items_df = increment.new_rows(ITEMS)
    new_orders_df = increment.new_rows(ORDERS)
    if increment.is_first:
        return increment.commit(
            aggregate_daily_sales(
                typed(new_items_df, ITEMS), conformed(new_orders_df, ORDERS)
            )
        )

    join_key = strip("order_id")
    order_columns = ("order_id", "order_purchase_timestamp", *ARRIVAL_ORDER_COLUMNS)
    affected_ids_df = new_items_df.select("order_id").union(
        new_orders_df.select("order_id")
    )
    with ScratchTables() as scratch:
        prior_raw_df = prefilter_by_key(
            increment.earlier_rows(ORDERS).select(*order_columns),
            affected_ids_df,
            join_key,
        )
        prior_raw_df = scratch.store(snapshot(prior_raw_df, ORDERS))
        current_orders_df = scratch.store(
            conformed(
                union_by_name([prior_raw_df, new_orders_df.select(*order_columns)]),
                ORDERS,
            )
        )
        prior_orders_df = typed(prior_raw_df, ORDERS)
        pending_items_df = prefilter_by_key(
            increment.earlier_rows(ITEMS), new_orders_df, join_key
        )
        pending_items_df = scratch.store(
            typed(pending_items_df.select("order_id", "price", "freight_value"), ITEMS)
        )
        delta_dfs = [
            aggregate_daily_sales(typed(new_items_df, ITEMS), current_orders_df),
            aggregate_daily_sales(
                pending_items_df, current_orders_df.exceptAll(prior_orders_df)
            ),
            aggregate_daily_sales(
                pending_items_df, prior_orders_df.exceptAll(current_orders_df)
            ).selectExpr(DATE_COLUMN, "-units AS units", "-revenue AS revenue"),
        ]
        net_delta_df = scratch.store(sum_by_key(delta_dfs, [DATE_COLUMN]))
        stored_df = table.read(increment.stored, keys=net_delta_df.select(DATE_COLUMN))
        return increment.commit(sum_by_key([net_delta_df, stored_df], [DATE_COLUMN]))


def compare_revenue_versions(
    lake: Lake, published: Version, refreshed: Version
) -> DataFrame:
    """Return daily revenue before and after a refresh, flagging the days the refresh wrote."""
    table = refreshed_revenue(lake)
    refreshed_flag_sql = f"{refreshed.number > published.number} AS refreshed"
    return (
        table.read(refreshed)
        .join(
            table.read(published).selectExpr(DATE_COLUMN, "revenue AS revenue_before"),
            DATE_COLUMN,
            "left",
        )
        .join(
            table.changes(refreshed).selectExpr(DATE_COLUMN, refreshed_flag_sql),
            DATE_COLUMN,
            "left",
        )
        .selectExpr(
            DATE_COLUMN,
            "double(revenue_before) AS revenue_before",
            "double(revenue) AS revenue",
            "coalesce(refreshed, false) AS refreshed",
        )
        .orderBy(DATE_COLUMN)
    )
