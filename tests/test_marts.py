"""Check the marts built from the sample shop's CSV files against hand-calculated results."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from lakemart.catalog import CUSTOMERS, ITEMS, MARKETING, SOURCES
from lakemart.marts import revenue, states
from lakemart.plans import gold, runs
from lakemart.sources.deliveries import find_files
from lakemart.sources.lake import Lake
from lakemart.sources.location import Location
from tests.shop import FIRST_RUN, write_shop

NEW_YEAR = date(2017, 1, 1)
DAY_AFTER = date(2017, 1, 2)
JANUARY = date(2018, 1, 15)
YEARS_END = date(2018, 12, 31)

EXPECTED = {
    "dim_date": [
        (NEW_YEAR, 2017, 1, 1, 52, 6),
        (DAY_AFTER, 2017, 1, 2, 1, 0),
        (JANUARY, 2018, 1, 15, 3, 0),
        (YEARS_END, 2018, 12, 31, 1, 0),
    ],
    "orders_by_day": [
        (NEW_YEAR, "canceled", 1),
        (NEW_YEAR, "delivered", 2),
        (DAY_AFTER, "canceled", 1),
        (JANUARY, "delivered", 1),
    ],
    "order_status_share": [
        ("delivered", 3, 3 / 7),
        ("canceled", 2, 2 / 7),
        (None, 1, 1 / 7),
        ("Shipped", 1, 1 / 7),
    ],
    "delivery_kpis": [(4, 4.0, 3.25, 1, 0.25)],
    "revenue_by_day": [(NEW_YEAR, 165.0), (DAY_AFTER, 0.0), (YEARS_END, 22.5)],
    "aov_by_day": [
        (NEW_YEAR, 165.0, 3, 55.0),
        (DAY_AFTER, 0.0, 1, 0.0),
        (YEARS_END, 22.5, 1, 22.5),
    ],
    "payment_mix_by_day": [
        (NEW_YEAR, "credit_card", 131.0),
        (NEW_YEAR, "voucher", 65.0),
        (DAY_AFTER, "bank_slip", 0.0),
    ],
    "review_score_by_day": [(NEW_YEAR, 4.0), (JANUARY, 1.0)],
    "customers_by_state": [("BB", 2), ("AA", 1)],
    "orders_by_state": [("AA", 3), ("BB", 2)],
    "delivery_kpis_by_state": [("AA", 2, 3.25, 0.5), ("BB", 1, -0.5, 0.0)],
}


@pytest.fixture(scope="module")
def shop_lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop") / "odd [name] 100%"
    lake = Lake.at(spark, str(base_dir / "lake"))
    files = find_files(Location(spark, write_shop(base_dir / "in")), SOURCES, FIRST_RUN)
    runs.Run.start(lake, files).advance()
    return lake


@pytest.mark.parametrize("name", EXPECTED)
def test_published_mart_and_csv_export_match_expected_rows_in_order(shop_lake, name):
    mart_df = shop_lake.gold(name).read()
    assert list(map(tuple, mart_df.collect())) == EXPECTED[name]

    (csv_path,) = Path(shop_lake.gold_csv(name).folder.path).glob("*.csv")
    text_rows = [
        ["" if value is None else str(value) for value in row] for row in EXPECTED[name]
    ]
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        mart_df.columns,
        *text_rows,
    ]


def test_revenue_series_uses_midnight_timestamps(shop_lake):
    assert tuple(gold.revenue_series(shop_lake).first()) == (
        datetime(2017, 1, 1),
        165.0,
    )


def test_silver_keeps_leading_zeros_and_unknown_columns(shop_lake):
    assert (
        shop_lake.silver(CUSTOMERS).read().first().customer_zip_code_prefix == "01037"
    )
    campaign = shop_lake.silver(MARKETING).read().first()
    assert (campaign["Campaign ID"], campaign["Cost.EUR"]) == ("7", "12.00")
    assert campaign.data_source == "marketing"


def test_revenue_includes_duplicate_items(shop_lake):
    tables = gold.read_silver(shop_lake)
    duplicated_items_df = tables[ITEMS.name].union(tables[ITEMS.name])
    revenue_df = revenue.revenue_by_day(duplicated_items_df, tables["orders"])
    assert [row.revenue for row in revenue_df.collect()] == [330.0, 0.0, 45.0]


def test_orders_by_state_avoids_join_explosion_on_hot_customer_key(spark):
    orders_df = spark.range(200_000).selectExpr(
        "string(id) AS order_id", "'hot' AS customer_id"
    )
    customers_df = spark.range(200_000).selectExpr(
        "'hot' AS customer_id", "id % 9000 AS customer_state"
    )
    counts_df = (
        states.orders_by_state(orders_df, customers_df).groupBy("orders_count").count()
    )
    assert dict(counts_df.collect()) == {200_000: 9000}


def test_orders_by_state_counts_distinct_order_ids_across_customers(table):
    customer_ids = {
        "twice": ["c1", "c1"],
        "shared": ["c1", "c2", "c3"],
        "half known": [None, "c1"],
    }
    order_rows = [
        (order, customer) for order, ids in customer_ids.items() for customer in ids
    ]
    customer_rows = [("c1", "AA"), ("c2", "AA"), ("c3", "BB")]
    result_df = states.orders_by_state(
        table("order_id string, customer_id string", [*order_rows, (None, "c3")]),
        table("customer_id string, customer_state string", customer_rows),
    )
    assert dict(result_df.collect()) == {"AA": 3, "BB": 1}


def test_duplicate_customer_affects_averages_but_not_order_count(shop_lake):
    tables = gold.read_silver(shop_lake)
    customers_df = tables["customers"].union(
        tables["customers"].filter("customer_id = 'c2'")
    )
    first_state = states.delivery_kpis_by_state(tables["orders"], customers_df).first()
    assert tuple(first_state) == ("AA", 2, 3.5, 2 / 3)
