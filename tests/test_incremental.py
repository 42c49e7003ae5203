"""Test that incremental jobs are idempotent, resumable and independent of batch boundaries."""

from unittest import mock
from uuid import uuid4

import pytest

from lakemart.catalog import CUSTOMERS, ITEMS, ORDERS, SOURCES
from lakemart.definitions import load_definition
from lakemart.incremental import addresses, orders, queries, revenue
from lakemart.incremental.increments import Increment
from lakemart.plans import bronze, runs
from lakemart.sources.deliveries import find_files
from lakemart.sources.location import Location
from lakemart.sources.tables import BronzeTables
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.odd_tables import LOAD_TIMES, write_export
from tests.shop import FIRST_RUN, get_file_mtimes, write_shop

EARLY_LOADS_FILTER = "ingestion_date < '2022-07-01'"

# SQL definition name -> (job, sources, reader returning the job's table in the definition's schema).
JOBS = {
    "silver_orders": (
        orders.merge_new_orders,
        [ORDERS],
        lambda lake: orders.first_seen_orders(lake).read().drop("increment_no"),
    ),
    "silver_orders_upsert_latest": (
        orders.refresh_current_orders,
        [ORDERS],
        orders.latest_states,
    ),
    "customer_address_history": (
        addresses.merge_addresses,
        [CUSTOMERS],
        lambda lake: addresses.address_history(lake).read(),
    ),
    "revenue_by_day": (
        revenue.refresh_revenue,
        [ITEMS, ORDERS],
        lambda lake: revenue.refreshed_revenue(lake)
        .read()
        .selectExpr(revenue.DATE_COLUMN, "double(revenue) AS revenue"),
    ),
}


@pytest.fixture
def tables(spark, odd_data):
    return BronzeTables(spark, odd_data)


def load(lake, tables, sources, condition="true"):
    for source in sources:
        bronze.append_loads(
            lake, source, tables.raw(source).filter(condition), uuid4().hex
        )


def test_failed_merge_leaves_table_readable_and_can_be_retried(lake, tables, odd_data):
    table = orders.first_seen_orders(lake)
    load(lake, tables, [ORDERS], EARLY_LOADS_FILTER)
    orders.merge_new_orders(lake)
    rows_before = table.read().collect()
    load(lake, tables, [ORDERS], f"NOT {EARLY_LOADS_FILTER}")
    with mock.patch.object(Location, "create_json", side_effect=OSError), pytest.raises(
        OSError
    ):
        orders.merge_new_orders(lake)
    assert_same_rows(table.read().collect(), rows_before)

    orders.merge_new_orders(lake)
    assert_matches_sql(
        table.read().drop("increment_no"), load_definition("silver_orders"), odd_data
    )


@pytest.mark.parametrize("name", JOBS)
def test_same_timestamp_and_backdated_loads_match_full_rebuild(
    lake, tables, odd_data, name
):
    job, sources, read_output = JOBS[name]
    for condition in (
        f"NOT {EARLY_LOADS_FILTER} AND row_id % 2 <> 0",
        f"NOT {EARLY_LOADS_FILTER} AND row_id % 2 = 0",
        EARLY_LOADS_FILTER,
    ):
        load(lake, tables, sources, condition)
        job(lake)
    assert_matches_sql(read_output(lake), load_definition(name), odd_data)

    mtimes_before = get_file_mtimes(lake.root)
    job(lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_refresh_during_pipeline_run_loses_no_data(spark, lake, tmp_path):
    files = find_files(Location(spark, write_shop(tmp_path / "in")), SOURCES, FIRST_RUN)
    runs.Run.start(lake, files, csv_twins=False).ingest(SOURCES[:4])
    job, _, read_output = JOBS["revenue_by_day"]
    job(lake)
    runs.resume(lake)
    job(lake)
    assert_same_rows(
        read_output(lake).collect(), lake.gold("revenue_by_day").read().collect()
    )
    assert sum(row.revenue for row in read_output(lake).collect()) == 187.5


def test_merge_reads_only_new_files_and_handles_schema_drift(lake, tables):
    table = orders.first_seen_orders(lake)
    history_df = tables.raw(ORDERS)
    drifted_df = history_df.filter(EARLY_LOADS_FILTER).selectExpr(
        "*", "'n' AS export_note"
    )
    bronze.append_loads(lake, ORDERS, drifted_df, "old")
    orders.merge_new_orders(lake)
    old_files = set(lake.read_bronze(ORDERS).inputFiles())
    load(lake, tables, [ORDERS], f"NOT {EARLY_LOADS_FILTER}")
    new_files = set(Increment.of(lake, table, [ORDERS]).new_rows(ORDERS).inputFiles())
    assert new_files == set(lake.read_bronze(ORDERS).inputFiles()) - old_files

    orders.merge_new_orders(lake)
    notes_df = table.read().select("increment_no", "export_note").distinct()
    assert_same_rows(notes_df.collect(), [(1, "n"), (2, None)])


def test_upsert_never_overwrites_newer_version_with_older(lake, tables, odd_data):
    history_df = tables.raw(ORDERS)
    newer_df, older_df = (
        history_df.filter(f"year(ingestion_timestamp) {op} 2022") for op in (">", "<=")
    )
    for batch_df in (newer_df, older_df, newer_df, older_df):
        version = orders.upsert_orders(lake, batch_df)

    table = orders.current_orders(lake)
    columns = "order_id, row_id, first_status, first_seen_at"
    expected = fetch_sql_rows(
        f"SELECT {columns} FROM ({load_definition('silver_orders_upsert_latest')})",
        odd_data,
    )
    assert_same_rows(table.read().select(columns.split(", ")).collect(), expected)
    assert table.changes(version).isEmpty()
    quarantined_rows = orders.orders_without_id(lake).read().collect()
    assert_same_rows(quarantined_rows, history_df.filter("order_id IS NULL").collect())


def test_address_history_handles_hot_key_across_partitions_and_increments(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        {
            "customer_id": "hot" if i % 4 else f"c{i % 40}",
            "customer_city": [None, "a", "b"][i * i // 997 % 3],
            "ingestion_timestamp": LOAD_TIMES[i // 100],
        }
        for i in range(600)
    ]
    data_dir = write_export(tmp_path, {"customers": rows})
    actual_df = queries.customer_address_history(
        spark, data_dir, cutoffs=LOAD_TIMES[2:5:2]
    )
    assert_matches_sql(actual_df, load_definition("customer_address_history"), data_dir)


def test_refresh_writes_only_affected_days(spark, lake, tmp_path):
    old_load = {"ingestion_timestamp": LOAD_TIMES[0]}
    new_load = {"ingestion_timestamp": LOAD_TIMES[-1]}
    loads_by_day = {
        "01": (old_load, old_load),
        "02": (old_load, new_load),
        "03": (new_load, old_load),
    }
    export = {
        "orders": [
            {
                "order_id": day,
                "order_purchase_timestamp": f"2022-01-{day}",
                **order_load,
            }
            for day, (order_load, _) in loads_by_day.items()
        ],
        "items": [
            {"order_id": day, "price": "0.1", "freight_value": "0.2", **item_load}
            for day, (_, item_load) in loads_by_day.items()
        ],
    }
    tables = BronzeTables(spark, write_export(tmp_path, export))
    for condition in (EARLY_LOADS_FILTER, f"NOT {EARLY_LOADS_FILTER}"):
        load(lake, tables, [ITEMS, ORDERS], condition)
        version = revenue.refresh_revenue(lake)
    changed_rows = revenue.refreshed_revenue(lake).changes(version).collect()
    assert sorted((row[0].day, float(row.revenue)) for row in changed_rows) == [
        (2, 0.3),
        (3, 0.3),
    ]
