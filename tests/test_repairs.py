"""Check that retracting loads gives the same results as never having ingested them."""

from unittest import mock

import pytest

from lakemart.catalog import ITEMS, ORDERS, SOURCES
from lakemart.cli import main
from lakemart.incremental import orders, revenue
from lakemart.plans import bronze, gold, repairs, runs
from lakemart.sources.deliveries import CsvFile, find_files
from lakemart.sources.location import Location
from lakemart.sources.retractions import LOAD_SCHEMA
from lakemart.streaming.flows import run_available_now
from lakemart.streaming.orders import order_count_flows, order_counts
from tests.shop import FILES, FIRST_RUN, SECOND_RUN, get_file_mtimes, write_shop


@pytest.fixture
def delivery(spark, tmp_path):
    def write_csv(source, name, content, received_at):
        (tmp_path / name).write_text(content)
        return CsvFile.inspect(
            Location(spark, str(tmp_path / name)), source, received_at
        )

    return write_csv


def total(mart_df):
    return sum(row.revenue for row in mart_df.collect())


def test_interrupted_repair_completes_on_retry_and_is_idempotent(
    spark, lake, tmp_path, delivery
):
    files = find_files(Location(spark, write_shop(tmp_path / "in")), SOURCES, FIRST_RUN)
    replay_file = delivery(
        ITEMS, "resent.csv", FILES["ecommerce/shop_order_items.csv"], SECOND_RUN
    )
    runs.Run.start(lake, [*files, replay_file]).advance()
    revenue.refresh_revenue(lake)
    mart = lake.gold("revenue_by_day")
    assert total(mart.read()) == total(revenue.refreshed_revenue(lake).read()) == 375
    unaffected_dirs = (
        lake.root / "raw",
        lake.silver(ORDERS).folder,
        lake.gold("dim_date").folder,
    )
    mtimes_before = {
        p: mtime for d in unaffected_dirs for p, mtime in get_file_mtimes(d).items()
    }

    with mock.patch.object(gold, "publish_marts", side_effect=OSError), pytest.raises(
        OSError
    ):
        repairs.retract_loads(lake)
    assert lake.read_bronze(ITEMS).count() == 8
    assert repairs.retract_loads(lake) == {"items": 8}

    csv_export_df = lake.gold_csv("revenue_by_day").read(mart.read().schema)
    revenue.refresh_revenue(lake)
    refreshed_df = revenue.refreshed_revenue(lake).read()
    assert total(mart.read()) == total(csv_export_df) == total(refreshed_df) == 187.5
    quarantine_df = repairs.quarantine_table(lake, ITEMS).read()
    load_counts_df = quarantine_df.groupBy("ingestion_timestamp", "source_file").count()
    assert load_counts_df.collect() == [(SECOND_RUN, "resent.csv", 8)]

    mtimes_after = get_file_mtimes(lake.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert repairs.retract_loads(lake) == {}
    assert get_file_mtimes(lake.root) == mtimes_after


def test_cli_retraction_excludes_load_from_refreshed_tables_and_new_streams(
    spark, lake, delivery
):
    header = "order_id,order_status,order_purchase_timestamp\n"
    good_file = delivery(
        ORDERS, "right.csv", f"{header}o1,placed,2023-01-01\n", FIRST_RUN
    )
    bad_records = "o1,canceled,2023-01-01\no2,placed,2023-01-01\n,placed,2023-01-01\n"
    bad_file = delivery(ORDERS, "wrong.csv", header + bad_records, FIRST_RUN)
    bronze.ingest(lake, [good_file, bad_file], [ORDERS])
    orders.refresh_current_orders(lake)

    command = ["retract", "--lake", lake.root.path]
    for name in ("wrong.csv", "unknown.csv"):
        command += ["--load", "orders", FIRST_RUN.isoformat(), name]
    assert main(command, spark) == main(command, spark) == 0
    assert repairs.quarantine_table(lake, ORDERS).read().count() == 3

    orders.refresh_current_orders(lake)
    statuses_df = orders.latest_states(lake).select("order_id", "order_status")
    assert statuses_df.collect() == [("o1", "placed")]
    assert orders.orders_without_id(lake).read().isEmpty()
    run_available_now(lake, order_count_flows(lake))
    assert [row[1:] for row in order_counts(lake).read().collect()] == [("placed", 1)]


def test_resumed_stream_skips_retracted_rows(lake, table, delivery):
    def ingest_order(name, order_id):
        content = f"order_id,order_status,order_purchase_timestamp\n{order_id},placed,2023-01-01\n"
        bronze.ingest(lake, [delivery(ORDERS, name, content, FIRST_RUN)], [ORDERS])

    ingest_order("first.csv", "o1")
    run_available_now(lake, order_count_flows(lake))
    for name, order_id in (
        ("second.csv", "o1"),
        ("third.csv", "o2"),
        ("wrong.csv", "o3"),
    ):
        ingest_order(name, order_id)
    bad_loads_df = table(
        f"source_name string, {LOAD_SCHEMA}", [("orders", FIRST_RUN, "wrong.csv")]
    )
    assert repairs.retract_loads(lake, bad_loads_df) == {"orders": 1}
    run_available_now(lake, order_count_flows(lake))
    assert [row.orders_count for row in order_counts(lake).read().collect()] == [2]
