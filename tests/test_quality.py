"""Tests for data quality jobs: each input row must be accounted for exactly once."""

from datetime import datetime

from lakemart.catalog import ITEMS, ORDERS, SOURCES
from lakemart.definitions import load_definition
from lakemart.plans import bronze
from lakemart.quality import queries
from lakemart.quality.deliveries import quarantine_records
from lakemart.quality.duplicates import deduplicate
from lakemart.quality.loads import replayed_loads
from lakemart.quality.orders import quarantine_orders
from lakemart.quality.times import recover_times
from lakemart.sources.deliveries import find_files
from lakemart.sources.location import Location
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import BronzeTables
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.odd_tables import write_export
from tests.shop import FIRST_RUN, write_shop


def test_union_of_accepted_and_rejected_records_equals_input(spark, lake, odd_data):
    df = BronzeTables(spark, odd_data).csv_records()
    accepted_df, rejected_df = quarantine_records(lake, df)
    assert_same_rows(
        accepted_df.union(rejected_df.select(df.columns)).collect(), df.collect()
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "empty",
        "misquoted",
        "short",
        "long",
    }


def test_valid_orders_are_typed_and_rejected_orders_stay_raw(spark, lake, odd_data):
    valid_df, rejected_df = quarantine_orders(
        lake, BronzeTables(spark, odd_data).raw(ORDERS)
    )
    valid_row_ids = {row.row_id for row in valid_df.collect()}
    conformed_rows = fetch_sql_rows(load_definition("silver_orders"), odd_data)
    assert (
        valid_row_ids
        and dict(valid_df.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    )
    assert valid_df.count() + rejected_df.count() == len(conformed_rows)
    expected_rejected = [row for row in conformed_rows if row[0] not in valid_row_ids]
    assert_same_rows(rejected_df.drop("reasons").collect(), expected_rejected)


def test_deduplication_quarantines_conflicts_but_not_equivalent_duplicates(
    spark, lake, tmp_path
):
    versions = [
        ("o1", "1", "5"),
        (" o1", "1.0", "5.00"),
        ("o1", "1e0", "6"),
        ("o1", "1.5", "5"),
    ]
    rows = [
        dict(zip(("order_id", "order_item_id", "price"), version))
        for version in versions
    ]
    history_df = BronzeTables(spark, write_export(tmp_path, {"items": rows})).raw(ITEMS)
    deduplicated_df, rejected_df = deduplicate(lake, ITEMS, history_df)
    assert_same_rows(
        deduplicated_df.select("row_id", "price", "source_file").collect(),
        [(0, 5.0, "items.csv")],
    )
    reasons = rejected_df.select("order_item_id", "reason").collect()
    assert_same_rows(reasons, [("1e0", "conflict"), ("1.5", "null_key")])


def test_replay_detection_requires_same_multiset_of_rows(spark, tmp_path):
    loads = {
        "1 original": [("a", None), ("a", None), ("b", "c")],
        "2 shuffled": [("b", "c"), ("a", None), ("a", None)],
        "3 other counts": [("a", None), ("b", "c"), ("b", "c")],
        "4 null moved": [(None, "a"), (None, "a"), ("b", "c")],
        "5 null emptied": [("a", ""), ("a", ""), ("b", "c")],
        "6 border moved": [("a", None), ("a", None), ("bc", "")],
    }
    rows = [
        {"source_file": name, "seller_id": seller, "seller_city": city}
        for name, load in loads.items()
        for seller, city in load
    ]
    replays = queries.replayed_loads(
        spark, write_export(tmp_path, {"sellers": rows})
    ).collect()
    assert [(r.source_file, r.original_file) for r in replays] == [
        ("2 shuffled", "1 original")
    ]


def test_replay_detection_scans_only_dates_with_matching_load_row_counts(table):
    rows = [
        ("a", "2024-01-01", "x"),
        ("a", None, "y"),
        ("b", "2024-01-02", "x"),
        ("b", "2024-01-02", "y"),
        ("longer", "2024-01-02", "x"),
        ("longer", "2024-01-02", "y"),
        ("longer", "2024-01-03", "unread"),
    ]
    df = materialize(
        table("source_file string, day string, value string", rows)
    ).selectExpr(
        "if(value = 'unread', raise_error('read needlessly'), value) AS value",
        "timestamp_ntz '2024-01-01' AS ingestion_timestamp",
        "date(day) AS ingestion_date",
        "source_file",
    )
    replays_df = replayed_loads({"sellers": df}).select(
        "source_file", "original_file", "row_count"
    )
    assert replays_df.collect() == [("b", "a", 2)]


def test_unknown_and_drifted_columns_are_compared_profiled_and_preserved(
    spark, lake, tmp_path
):
    input_dir = write_shop(tmp_path / "in")
    extra_files = {
        "marketing/marketing_a.csv": "Company,Cost\nx,1\ny,2\n",
        "marketing/marketing_b.csv": "Company,Cost\nx,3\nz,4\n",
        "marketing/marketing_c.csv": "Cost,Company\n2,y\n1,x\n",
        "ecommerce/more_orders.csv": "order_id,export_note\n,no key\no9,late\n",
    }
    for name, content in extra_files.items():
        (tmp_path / "in" / name).write_text(content)
    bronze.ingest(lake, find_files(Location(spark, input_dir), SOURCES, FIRST_RUN))

    replays_df = queries.replayed_loads(spark, lake.root.path).select(
        "source_file", "original_file"
    )
    assert replays_df.collect() == [("marketing_c.csv", "marketing_a.csv")]
    profile_df = queries.column_profile(spark, lake.root.path).filter(
        "source_name = 'marketing'"
    )
    distinct_counts = dict(profile_df.select("column_name", "distinct_count").collect())
    assert distinct_counts == {"Company": 3, "Cost": 4, "Campaign ID": 1, "Cost.EUR": 1}

    history_df = BronzeTables(spark, lake.root.path).whole(ORDERS)
    output_dfs = [
        *deduplicate(lake, ORDERS, history_df),
        quarantine_orders(lake, history_df)[1],
    ]
    notes = [{row.export_note for row in df.collect()} - {None} for df in output_dfs]
    assert notes == [{"late"}, {"no key"}, {"late", "no key"}]


def test_load_volume_is_compared_with_median_of_prior_days(spark, tmp_path):
    rows = [
        {"ingestion_timestamp": datetime(2022, 1, day)}
        for day, count in enumerate([4, 6, 12, 3, 5], 1)
        for _ in range(count)
    ]
    result_df = queries.load_volume_anomalies(
        spark, write_export(tmp_path, {"sellers": rows})
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (4, None, None),
        (6, 4.0, None),
        (12, 5.0, "spike"),
        (3, 6.0, "drop"),
        (5, 5.0, None),
    ]


def test_stale_status_check_compares_earliest_and_latest_records(spark, tmp_path):
    updates = [
        ("a", "placed"),
        ("b", "placed"),
        ("c", None),
        ("d", "placed"),
        (None, "placed"),
    ]
    updates += [
        (" a", "shipped"),
        ("b", "shipped"),
        ("a", "delivered"),
        ("b", "placed "),
    ]
    rows = [
        {"order_id": order_id, "order_status": status} for order_id, status in updates
    ]
    result_df = queries.stale_order_statuses(
        spark, write_export(tmp_path, {"orders": rows})
    )
    expected = [("placed", "delivered", 1, True), ("placed", "placed", 2, False)]
    expected += [(None, None, 1, False)]
    assert_same_rows(result_df.collect(), expected)


def test_one_timestamp_format_is_inferred_per_column_unless_declared(
    spark, lake, tmp_path
):
    columns = {
        "order_purchase_timestamp": [
            "03/04/2022 10:56",
            " 25/04/2022",
            "2022-01-02",
            "3/4/2022",
        ],
        "order_approved_at": ["03/04/2022", "", "01/01/9999", None],
        "order_estimated_delivery_date": [
            "03/04/2022",
            "2022/03/04T01:02:03.5",
            None,
            None,
        ],
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    history_df = BronzeTables(spark, write_export(tmp_path, {"orders": rows})).whole(
        ORDERS
    )
    declared_formats = {"order_estimated_delivery_date": "YYYY/MM/DD"}
    _, audit_df = recover_times(lake, {"orders": history_df}, declared_formats)
    assert {row.column_name: row[2:] for row in audit_df.collect() if row.layout} == {
        "order_purchase_timestamp": ("DD/MM/YYYY", 2, 1),
        "order_approved_at": ("MM/DD/YYYY", 1, 2),
        "order_estimated_delivery_date": ("YYYY/MM/DD", 1, 1),
    }
    assert lake.cleaned("orders_typed").read().orderBy("row_id").select(
        *columns
    ).collect() == [
        (datetime(2022, 4, 3, 10, 56), datetime(2022, 3, 4), None),
        (datetime(2022, 4, 25), None, datetime(2022, 3, 4, 1, 2, 3, 500_000)),
        (datetime(2022, 1, 2), None, None),
        (None, None, None),
    ]
