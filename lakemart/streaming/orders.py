"""Streaming order counts and overdue order alerts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, ORDERS
from lakemart.functions.times import (
    elapsed_seconds,
    seconds_to_days,
    timestamp_ntz_literal,
)
from lakemart.marts.measures import NOT_ABANDONED, with_purchase_day
from lakemart.operators.combine import prefilter_by_key
from lakemart.operators.conform import typed
from lakemart.sources.lake import Lake
from lakemart.sources.versions import Version, VersionedTable
from lakemart.streaming.first_arrivals import new_first_arrivals, record_signed_changes
from lakemart.streaming.flows import MicroBatch, Flow, bronze_stream
from lakemart.streaming.sinks import accumulate_batch, is_batch_committed

ESTIMATED_DELIVERY_COLUMN = "order_estimated_delivery_date"

_ORDER_COUNT_KEY = ("order_purchase_date", "order_status")
_ALERT_COLUMNS = ("order_id", "order_status", ESTIMATED_DELIVERY_COLUMN)


def order_counts(lake: Lake) -> VersionedTable:
    """Return the streaming equivalent of the ``orders_by_day`` mart."""
    return lake.live("orders_by_day", _ORDER_COUNT_KEY)


def order_count_flows(lake: Lake) -> list[Flow]:
    """Build a flow that counts each raw order ID once, by its first row's purchase date and status."""
    flow_name = "orders_by_day"
    dedup_table = VersionedTable(lake.stream_state(flow_name) / "counted", ("raw_id",))

    def process_batch(arrivals_df: DataFrame, batch: MicroBatch) -> None:
        changes_df = (
            record_signed_changes(dedup_table, arrivals_df, batch)
            .filter("order_purchase_date IS NOT NULL AND order_status IS NOT NULL")
            .selectExpr(*_ORDER_COUNT_KEY, "sign AS orders_count")
        )
        accumulate_batch(order_counts(lake), changes_df, batch, keep="orders_count > 0")

    raw_df = bronze_stream(lake, ORDERS).selectExpr("*", "order_id AS raw_id")
    orders_df = with_purchase_day(typed(raw_df, ORDERS))
    return [
        Flow(
            flow_name,
            new_first_arrivals(orders_df, dedup_table.key, _ORDER_COUNT_KEY),
            process_batch,
            "update",
        )
    ]


def overdue_alerts(lake: Lake) -> VersionedTable:
    """Return the table of open orders that are past their estimated delivery date."""
    return replace(
        lake.live("overdue_orders", ORDERS.business_key, "overdue"), transient=True
    )


def live_overdue_orders(lake: Lake) -> DataFrame:
    """Return the open alerts, with ``days_overdue`` as of the last batch's watermark."""
    alerts_table = overdue_alerts(lake)
    latest_version = alerts_table.latest()
    return (
        alerts_table.read(latest_version)
        .withColumn("clock", timestamp_ntz_literal(_get_watermark(latest_version)))
        .withColumn("seconds", elapsed_seconds(ESTIMATED_DELIVERY_COLUMN, "clock"))
        .select(*_ALERT_COLUMNS, seconds_to_days("seconds").alias("days_overdue"))
    )


def overdue_flows(lake: Lake) -> list[Flow]:
    """Build a flow that tracks each order's latest state and raises or clears alerts every batch.

    The watermark is the latest ingestion time seen. Open orders, a small fraction of all orders,
    are kept in a watch list so that they become overdue as the watermark advances, even without
    further updates. Apart from compaction, a batch writes only its own and newly overdue orders.
    """
    flow_name = "overdue_orders"
    watch_list = VersionedTable(
        lake.stream_state(flow_name) / "watch_list",
        ORDERS.business_key,
        "awaited",
        transient=True,
    )

    def process_batch(states_df: DataFrame, batch: MicroBatch) -> None:
        states_df.persist()
        try:
            _update_watch_list(watch_list, states_df, batch)
        finally:
            states_df.unpersist()
        _update_alerts(overdue_alerts(lake), watch_list, batch)

    is_open_expr = f"""order_delivered_customer_date IS NULL AND {ESTIMATED_DELIVERY_COLUMN} IS NOT NULL
        AND {NOT_ABANDONED} AS awaited"""
    states_df = (
        typed(bronze_stream(lake, ORDERS), ORDERS)
        .groupBy("order_id")
        .agg(
            expr(
                f"max(struct({', '.join(ARRIVAL_ORDER_COLUMNS)}, order_status, {ESTIMATED_DELIVERY_COLUMN}, {is_open_expr})) AS last"
            )
        )
        .selectExpr("order_id", "last.*")
    )
    return [Flow(flow_name, states_df, process_batch, "update")]


def _update_watch_list(
    watch_list: VersionedTable, states_df: DataFrame, batch: MicroBatch
) -> None:
    # Spark only commits query state when the batch is evaluated, so run this action on replay too.
    max_ingestion_time = (
        states_df.selectExpr("max(ingestion_timestamp)").first()[0] or datetime.min
    )
    latest_version = watch_list.latest()
    if not is_batch_committed(latest_version, batch):
        updates_df = states_df.filter("order_id IS NOT NULL").select(
            *_ALERT_COLUMNS, "awaited"
        )
        watch_list.upsert(
            updates_df,
            clock=max(max_ingestion_time, _get_watermark(latest_version)).isoformat(),
            **batch.progress,
        )


def _update_alerts(
    alerts_table: VersionedTable, watch_list: VersionedTable, batch: MicroBatch
) -> None:
    alerts_version = alerts_table.latest()
    watch_version = watch_list.latest()
    if is_batch_committed(alerts_version, batch):
        return
    is_overdue = col("awaited") & (
        col(ESTIMATED_DELIVERY_COLUMN)
        < timestamp_ntz_literal(_get_watermark(watch_version))
    )
    changes_df = watch_list.changes(watch_version)
    if alerts_version.number and _get_watermark(alerts_version) < _get_watermark(
        watch_version
    ):
        is_newly_overdue = is_overdue & (
            col(ESTIMATED_DELIVERY_COLUMN)
            >= timestamp_ntz_literal(_get_watermark(alerts_version))
        )
        candidates_df = watch_list.read_part(
            watch_version,
            lambda df: prefilter_by_key(
                df, df.filter(is_newly_overdue), col("order_id")
            ),
        )
        changes_df = changes_df.unionByName(
            candidates_df.filter(is_newly_overdue)
        ).distinct()
    alerts_table.upsert(
        changes_df.select(*_ALERT_COLUMNS, is_overdue.alias("overdue")),
        **watch_version.progress,
    )


def _get_watermark(version: Version) -> datetime:
    return (
        datetime.fromisoformat(version.progress["clock"])
        if version.number
        else datetime.min
    )
