"""Streaming revenue and payment totals per purchase date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakemart.catalog import ITEMS, ORDERS, PAYMENTS
from lakemart.marts.measures import with_item_total, with_purchase_day
from lakemart.marts.revenue import aggregate_daily_payments
from lakemart.operators.combine import prefilter_by_key, union_by_name
from lakemart.operators.conform import key_not_null_condition, typed
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.lake import Lake
from lakemart.sources.versions import VersionedTable
from lakemart.streaming.first_arrivals import new_first_arrivals, record_signed_changes
from lakemart.streaming.flows import MicroBatch, Flow, bronze_stream, read_stream
from lakemart.streaming.sinks import accumulate_batch, append_batch

DATE_COLUMN = "order_purchase_date"

# Rows with a date add or retract an order's purchase date. Rows without one sum its item changes.
_FEED_SCHEMA = (
    f"order_id string, {DATE_COLUMN} date, weight bigint, amount decimal(38, 12)"
)


def live_revenue(lake: Lake) -> DataFrame:
    """Return units and revenue per purchase date, counting each order and item once."""
    return (
        _sales_table(lake)
        .read()
        .selectExpr(DATE_COLUMN, "units", "double(revenue) AS revenue")
    )


def revenue_flows(lake: Lake) -> list[Flow]:
    """Build flows that deduplicate orders and items, then join them whichever side arrives first.

    The first flow writes signed changes to a change feed, aggregating each order's items into one
    row per batch regardless of order size. The second runs a stream-stream join of the feed's order
    and item rows, buffering items in state until their order arrives. The signs of the two sides
    are multiplied, so retractions propagate through the join.
    """
    state_folder = lake.stream_state("sales_changes")
    dedup_table = VersionedTable(state_folder / "counted", ITEMS.business_key)
    change_feed = AppendOnlyTable(state_folder / "feed")
    change_feed.folder.make_folder()

    def write_change_feed(arrivals_df: DataFrame, batch: MicroBatch) -> None:
        changes_df = (
            record_signed_changes(dedup_table, arrivals_df, batch)
            .filter(f"order_item_id IS NOT NULL OR {DATE_COLUMN} IS NOT NULL")
            .groupBy("order_id", DATE_COLUMN)
            .agg(
                expr("sum(sign) AS weight"),
                expr(
                    "coalesce(sum(if(sign > 0, item_total, -item_total)), 0) AS amount"
                ),
            )
        )
        append_batch(change_feed, changes_df, batch)

    def update_mart(sales_df: DataFrame, batch: MicroBatch) -> None:
        accumulate_batch(_sales_table(lake), sales_df, batch, keep="units > 0")

    # Orders use the same deduplication key as items, with a null order_item_id.
    orders_df = typed(bronze_stream(lake, ORDERS), ORDERS).filter(
        key_not_null_condition(ORDERS)
    )
    items_df = typed(bronze_stream(lake, ITEMS), ITEMS).filter(
        key_not_null_condition(ITEMS)
    )
    combined_df = union_by_name(
        [with_purchase_day(orders_df), with_item_total(items_df)]
    )
    arrivals_df = new_first_arrivals(
        combined_df, dedup_table.key, [DATE_COLUMN, "item_total"]
    )

    changes_df = read_stream(change_feed.folder, _FEED_SCHEMA)
    order_dates_df = changes_df.filter(f"{DATE_COLUMN} IS NOT NULL AND weight <> 0")
    sales_df = (
        changes_df.filter(f"{DATE_COLUMN} IS NULL")
        .drop(DATE_COLUMN)
        .join(
            order_dates_df.selectExpr("order_id", DATE_COLUMN, "weight AS sign"),
            "order_id",
        )
        .selectExpr(
            DATE_COLUMN,
            "sign * weight AS units",
            "if(sign > 0, amount, -amount) AS revenue",
        )
    )
    return [
        Flow("sales_changes", arrivals_df, write_change_feed, "update"),
        Flow("sales_by_day", sales_df, update_mart),
    ]


def live_payment_mix(lake: Lake) -> DataFrame:
    """Return the streaming equivalent of the ``payment_mix_by_day`` mart."""
    totals_df = _payment_mix_table(lake).read()
    return totals_df.selectExpr(
        DATE_COLUMN, "payment_type", "double(paid) AS payment_value_sum"
    )


def payment_mix_flows(lake: Lake) -> list[Flow]:
    """Build a flow that joins each payment batch to the current Silver orders and updates the totals."""

    def process_batch(payments_df: DataFrame, batch: MicroBatch) -> None:
        accumulate_batch(
            _payment_mix_table(lake), dated_payments(lake, payments_df), batch
        )

    payments_df = typed(bronze_stream(lake, PAYMENTS), PAYMENTS)
    return [
        Flow(
            "payment_mix",
            payments_df.select("order_id", "payment_type", "payment_value"),
            process_batch,
        )
    ]


def dated_payments(lake: Lake, payments_df: DataFrame) -> DataFrame:
    """Sum a batch's payments by purchase date and type, prefiltering orders to reduce the shuffle."""
    return aggregate_daily_payments(
        payments_df, prefilter_by_key(_order_times(lake), payments_df, col("order_id"))
    )


def _order_times(lake: Lake) -> DataFrame:
    """Return each Silver order's ID and purchase time, cast and materialized once per snapshot."""
    table = VersionedTable(lake.stream_state("payment_mix") / "order_times")
    silver_table = lake.silver(ORDERS)
    version = table.latest()
    if version.progress.get("snapshot") != (snapshot_id := silver_table.edition()):
        raw_df = silver_table.read("order_id string, order_purchase_timestamp string")
        version = table.replace(typed(raw_df, ORDERS).dropna(), snapshot=snapshot_id)
    return table.read(version)


def _sales_table(lake: Lake) -> VersionedTable:
    return lake.live("sales_by_day", (DATE_COLUMN,))


def _payment_mix_table(lake: Lake) -> VersionedTable:
    return lake.live("payment_mix_by_day", (DATE_COLUMN, "payment_type"))
