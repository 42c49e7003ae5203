"""Tests that streams converge to the batch result despite out-of-order loads and replays."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakemart.catalog import ITEMS, LINEAGE_COLUMNS, ORDERS, PAYMENTS, REVIEWS
from lakemart.definitions import load_definition
from lakemart.operators.conform import select_or_null
from lakemart.plans import bronze, silver
from lakemart.sources import versions
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import BronzeTables
from lakemart.streaming import ingest, orders, revenue, reviews
from lakemart.streaming.flows import run_available_now, start_flows
from tests.comparison import assert_matches_sql, executed_plan
from tests.shop import get_file_mtimes

# Maps each stream name to its sources, flow factory and result reader.
STREAMS = {
    "stream_orders_by_day": (
        [ORDERS],
        orders.order_count_flows,
        lambda lake: orders.order_counts(lake).read(),
    ),
    "stream_overdue_orders": (
        [ORDERS],
        orders.overdue_flows,
        orders.live_overdue_orders,
    ),
    "stream_revenue_by_day": (
        [ORDERS, ITEMS],
        revenue.revenue_flows,
        revenue.live_revenue,
    ),
    "stream_payment_mix": (
        [PAYMENTS],
        revenue.payment_mix_flows,
        revenue.live_payment_mix,
    ),
    "stream_review_windows": (
        [REVIEWS],
        reviews.review_window_flows,
        reviews.live_review_windows,
    ),
}


def crash_before_checkpoint(lake, flows):
    """Force a replay: fail each flow after it writes a micro-batch but before Spark commits it."""
    for flow in flows:

        def write_then_fail(batch_df, batch, handle_batch=flow.handle_batch):
            handle_batch(batch_df, batch)
            raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            run_available_now(lake, [replace(flow, handle_batch=write_then_fail)])


def test_replayed_batch_is_ingested_exactly_once(spark, lake, small_data):
    landing_table = AppendOnlyTable(lake.landing / "records")
    landing_table.append(BronzeTables(spark, small_data).csv_records(), "all")
    crash_before_checkpoint(
        lake, ingest.ingest_flows(lake, landing_table.folder, ITEMS)
    )
    run_available_now(lake, ingest.ingest_flows(lake, landing_table.folder, ITEMS))
    bronze_df = select_or_null(
        lake.read_bronze(ITEMS), [*ITEMS.columns, *LINEAGE_COLUMNS]
    )
    assert_matches_sql(bronze_df, load_definition("stream_bronze_ingest"), small_data)


def test_reset_checkpoint_raises_and_new_landing_table_is_ingested(
    spark, lake, small_data
):
    tables = BronzeTables(spark, small_data)
    old_landing, new_landing = (
        AppendOnlyTable(lake.landing / name) for name in ("first", "second")
    )
    for landing_table in (old_landing, new_landing):
        landing_table.append(tables.csv_records(), "all")
    flows = ingest.ingest_flows(lake, old_landing.folder, ORDERS)
    run_available_now(lake, flows)
    flows += orders.order_count_flows(lake)
    run_available_now(lake, flows)
    initial_count = lake.read_bronze(ORDERS).count()

    for flow in flows:
        checkpoint = Path(lake.stream_state(flow.name).path, "checkpoint")
        checkpoint.rename(checkpoint.with_name("lost"))
        with pytest.raises(StreamingQueryException, match="has a new checkpoint"):
            run_available_now(lake, [flow])
    run_available_now(
        lake, ingest.ingest_flows(lake, new_landing.folder, ORDERS, name="second")
    )
    assert lake.read_bronze(ORDERS).count() == 2 * initial_count


def test_payment_batch_avoids_recasting_and_shuffling_all_orders(
    spark, lake, small_data, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    tables = BronzeTables(spark, small_data)
    batch_df = materialize(tables.typed(PAYMENTS).limit(5))
    silver.write_snapshot(lake, ORDERS, tables.raw(ORDERS))
    assert not revenue.dated_payments(lake, batch_df).isEmpty()

    mtimes_before = get_file_mtimes(lake.root)
    plan = executed_plan(revenue.dated_payments(lake, batch_df))
    assert get_file_mtimes(lake.root) == mtimes_before and "RLIKE" not in plan
    scan_pos = re.search(
        r"FileScan parquet \[order_id#\d+,order_purchase_timestamp", plan
    ).start()
    assert "LeftSemi" in plan[plan.rindex("Exchange", 0, scan_pos) : scan_pos]

    silver.write_snapshot(lake, ORDERS, tables.raw(ORDERS).limit(0))
    assert revenue.dated_payments(lake, batch_df).isEmpty()


def test_running_stream_triggers_and_clears_overdue_alerts(spark, lake, monkeypatch):
    monkeypatch.setattr(versions, "FOLD_EVERY", 2)

    def append_order(load_date, order_id, estimated_date=None, delivered_date=None):
        order_df = spark.sql(
            """SELECT 1L AS row_id, string(:id) AS order_id,
                      string(:estimate) AS order_estimated_delivery_date,
                      string(:delivered) AS order_delivered_customer_date,
                      CAST(:day AS timestamp_ntz) AS ingestion_timestamp,
                      date(:day) AS ingestion_date, 'f.csv' AS source_file""",
            {
                "day": load_date,
                "id": order_id,
                "estimate": estimated_date,
                "delivered": delivered_date,
            },
        )
        bronze.append_loads(lake, ORDERS, order_df, load_date)

    def process_and_get_alerts():
        query.processAllAvailable()
        return dict(
            orders.live_overdue_orders(lake)
            .select("order_id", "days_overdue")
            .collect()
        )

    append_order("2022-01-01", "o1", estimated_date="2022-01-05")
    (query,) = start_flows(lake, orders.overdue_flows(lake), "100 milliseconds")
    try:
        assert process_and_get_alerts() == {}
        append_order("2022-01-07", None)
        assert process_and_get_alerts() == {"o1": 2.0}
        append_order("2022-01-08", "o2", estimated_date="2022-01-08")
        assert process_and_get_alerts() == {"o1": 3.0}
        alerts_table = orders.overdue_alerts(lake)
        assert [
            row.order_id
            for row in alerts_table.changes(alerts_table.latest()).collect()
        ] == ["o2"]
        append_order(
            "2022-01-09", "o1", estimated_date="2022-01-05", delivered_date="2022-01-08"
        )
        assert process_and_get_alerts() == {"o2": 1.0}
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
