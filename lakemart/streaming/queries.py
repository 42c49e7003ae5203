"""Dry runs of the streaming jobs that replay a folder's history in a temporary lake.

Each stream is stopped after every period and restarted from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import ITEMS, LINEAGE_COLUMNS, ORDERS, PAYMENTS, REVIEWS
from lakemart.operators.conform import select_or_null
from lakemart.plans.silver import write_snapshot
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.lake import Lake
from lakemart.sources.records import filter_records_by_source
from lakemart.sources.tables import BronzeTables
from lakemart.streaming import ingest, orders, revenue, reviews
from lakemart.streaming.flows import run_available_now
from lakemart.streaming.replay import build_period_filters, replay_bronze


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending item records into Bronze and return the resulting table."""
    lake = Lake.temporary(spark)
    landing_table = AppendOnlyTable(lake.landing / "records")
    records_df = filter_records_by_source(
        BronzeTables(spark, data_dir).csv_records(), [ITEMS]
    )
    for period_index, period_filter in enumerate(
        build_period_filters(records_df, "received_at")
    ):
        landing_table.append(records_df.filter(period_filter), f"period-{period_index}")
        run_available_now(lake, ingest.ingest_flows(lake, landing_table.folder, ITEMS))
    return select_or_null(lake.read_bronze(ITEMS), [*ITEMS.columns, *LINEAGE_COLUMNS])


def stream_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per day and status from a stream, deduplicating resent orders."""
    lake = Lake.temporary(spark)
    replay_bronze(
        lake, BronzeTables(spark, data_dir), [ORDERS], orders.order_count_flows
    )
    return orders.order_counts(lake).read()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are overdue and undelivered once the stream reaches the latest load."""
    lake = Lake.temporary(spark)
    replay_bronze(lake, BronzeTables(spark, data_dir), [ORDERS], orders.overdue_flows)
    return orders.live_overdue_orders(lake)


def stream_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units and revenue from order and item streams, deduplicating replayed files."""
    lake = Lake.temporary(spark)
    replay_bronze(
        lake, BronzeTables(spark, data_dir), [ORDERS, ITEMS], revenue.revenue_flows
    )
    return revenue.live_revenue(lake)


def stream_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily payment mix from the payments stream joined to the Silver orders snapshot."""
    lake = Lake.temporary(spark)
    tables = BronzeTables(spark, data_dir)
    write_snapshot(lake, ORDERS, tables.raw(ORDERS))
    replay_bronze(lake, tables, [PAYMENTS], revenue.payment_mix_flows)
    return revenue.live_payment_mix(lake)


def stream_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and score per sliding seven-day window, including late-arriving reviews."""
    lake = Lake.temporary(spark)
    replay_bronze(
        lake, BronzeTables(spark, data_dir), [REVIEWS], reviews.review_window_flows
    )
    return reviews.live_review_windows(lake)
