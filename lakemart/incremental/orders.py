"""Incremental merges for Silver orders: first-seen records and latest state."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, ORDERS, ROW_ID_COLUMN
from lakemart.incremental.increments import Increment
from lakemart.operators.combine import prefilter_by_key
from lakemart.operators.conform import snapshot, typed
from lakemart.sources.lake import Lake
from lakemart.sources.versions import Version, VersionedTable

_ATTRIBUTE_COLUMNS = [name for name in ORDERS.columns if name != "order_id"]
_FIRST_SEEN_COLUMNS = ["first_seen_at", "first_file", "first_row_id", "first_status"]


def first_seen_orders(lake: Lake) -> VersionedTable:
    """Return the table of each raw order id's earliest record and its increment number."""
    return lake.merged("orders_first_seen", ORDERS.snapshot_key)


def current_orders(lake: Lake) -> VersionedTable:
    """Return the table of each order's latest typed record and its first-seen time and status."""
    return lake.merged("orders_current", ORDERS.business_key)


def latest_states(lake: Lake) -> DataFrame:
    """Return the current orders without the merge bookkeeping columns."""
    history_columns = ["ingestion_timestamp", "first_status", "first_seen_at"]
    output_columns = ["order_id", ROW_ID_COLUMN, *_ATTRIBUTE_COLUMNS, *history_columns]
    return current_orders(lake).read().select(output_columns)


def orders_without_id(lake: Lake) -> VersionedTable:
    """Return the quarantine table for raw rows with a null order id, which cannot be upserted."""
    return VersionedTable(lake.quarantine("orders_without_id"), ARRIVAL_ORDER_COLUMNS)


def merge_new_orders(lake: Lake) -> Version:
    """Insert new orders from unmerged loads, preserving all their columns.

    The result always equals a full snapshot rebuild, but a merge reads only the new loads and the
    stored ids and arrival columns. A stored row is replaced only by an earlier, backdated row.
    """
    table = first_seen_orders(lake)
    increment = Increment.of(lake, table, [ORDERS])
    if not increment.is_due:
        return increment.stored
    incoming_df = increment.new_rows(ORDERS)
    arrival_sql = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"
    new_orders_df = snapshot(incoming_df, ORDERS)
    if not increment.is_first:
        stored_df = table.read_part(
            increment.stored,
            lambda df: prefilter_by_key(df, incoming_df, col("order_id")),
        ).selectExpr("order_id AS _stored_id", f"{arrival_sql} AS _stored_arrival")
        already_seen = expr(
            f"order_id <=> _stored_id AND _stored_arrival <= {arrival_sql}"
        )
        new_orders_df = new_orders_df.join(stored_df, already_seen, "left_anti")
    return increment.commit(
        new_orders_df.withColumn("increment_no", lit(increment.stored.number + 1))
    )


def refresh_current_orders(lake: Lake) -> Version:
    """Upsert unmerged loads into the current orders table."""
    increment = Increment.of(lake, current_orders(lake), [ORDERS])
    if not increment.is_due:
        return increment.stored
    raw_df = increment.new_rows(ORDERS)
    return upsert_orders(
        lake, raw_df, anew=increment.follows_retraction, **increment.progress
    )


def upsert_orders(
    lake: Lake, raw_df: DataFrame, anew: bool = False, **progress: Any
) -> Version:
    """Insert new orders and replace existing ones with their latest record, including nulls.

    Stored and incoming rows are compared by arrival order, so the upsert is idempotent and
    order-independent: an older version never replaces a newer one. Only changed orders are
    written. Rows without an id are quarantined. With ``anew``, both tables are overwritten.
    """
    write = VersionedTable.replace if anew else VersionedTable.upsert
    write(orders_without_id(lake), raw_df.filter("order_id IS NULL"))

    table = current_orders(lake)
    latest_version = table.latest()
    incoming_df = typed(raw_df.filter("order_id IS NOT NULL"), ORDERS)
    first_seen_exprs = dict(
        zip(
            _FIRST_SEEN_COLUMNS,
            map(expr, [*ARRIVAL_ORDER_COLUMNS, "order_status"]),
            strict=True,
        )
    )
    versions_df = _to_version_structs(
        incoming_df.withColumns(first_seen_exprs), stored=False
    )
    if latest_version.number and not anew:
        stored_df = table.read(
            latest_version, keys=incoming_df.select("order_id").distinct()
        )
        versions_df = versions_df.unionByName(
            _to_version_structs(stored_df, stored=True)
        )

    changed_df = (
        versions_df.groupBy("order_id")
        .agg(
            expr("max(latest) AS latest"),
            expr("min(earliest) AS earliest"),
            expr("max(struct(latest, earliest)) FILTER (WHERE stored) AS before"),
        )
        .filter("before IS DISTINCT FROM struct(latest, earliest)")
    )
    return write(
        table, changed_df.selectExpr("order_id", "latest.*", "earliest.*"), **progress
    )


def _to_version_structs(orders_df: DataFrame, stored: bool) -> DataFrame:
    return orders_df.selectExpr(
        "order_id",
        f"struct({', '.join([*ARRIVAL_ORDER_COLUMNS, *_ATTRIBUTE_COLUMNS])}) AS latest",
        f"struct({', '.join(_FIRST_SEEN_COLUMNS)}) AS earliest",
        f"{stored} AS stored",
    )
