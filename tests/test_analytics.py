"""Test the analytics queries on three synthetic orders against hand-computed results."""

import math
from datetime import date

import pytest

from lakemart.analytics import queries
from tests.comparison import assert_same_rows
from tests.odd_tables import write_export

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
SUNDAY = date(2022, 1, 30)
MONDAY = date(2022, 1, 31)
THREE_DEGREES_KM = 6371 * math.radians(3)

TABLES = {
    "orders": """
        order_id customer_id order_status order_purchase_timestamp order_estimated_delivery_date \
            order_delivered_customer_date
        o1 c1 delivered 2022-01-30 2022-01-31 2022-02-01
        o2 c2 delivered 2022-02-01 2022-02-10 2022-02-05
        o3 c3 shipped   2022-02-01""",
    "customers": """
        customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state
        c1 u1 z1 x AA
        c2 u1 z1 x AA
        c3 u2 z2 y BB
        c3 u3 z2 y BB""",
    "items": """
        order_id order_item_id product_id seller_id price freight_value
        o1 1 p1 s1 10 1
        o1 2 p1 s1 10 1
        o1 3 p2 s2 20 4
        o2 1 p2 s2 30 2
        o3 1 p1 s1  7 1""",
    "payments": "order_id payment_sequential payment_value\n o1 1 40\n o1 2 6\n o2 1 32",
    "reviews": "review_id order_id review_score\n r1 o1 1\n r2 o1 2\n r3 o2 5",
    "products": "product_id product_category_name\n p1 jeux\n p2 outils",
    "categories": "product_category_name product_category_name_english\n jeux toys",
    "sellers": "seller_id seller_zip_code_prefix seller_state\n s1 z1 AA\n s2 z2 BB",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng\n z1 0 0\n z2 0 3",
}

EXPECTED = {
    "order_facts": [
        ("o1", SUNDAY, "delivered", "u1", "AA", 3, 2, 46.0, 46.0, 1.5, 2.0, True),
        ("o2", FEBRUARY, "delivered", "u1", "AA", 1, 1, 32.0, 32.0, 5.0, 4.0, False),
        ("o3", FEBRUARY, "shipped", "u2", "BB", 1, 1, 8.0, 0.0, None, None, None),
    ],
    "revenue_by_category_month": [
        (JANUARY, "toys", 2, 1, 22.0, 22 / 46),
        (JANUARY, "outils", 1, 1, 24.0, 24 / 46),
        (FEBRUARY, "toys", 1, 1, 8.0, 0.2),
        (FEBRUARY, "outils", 1, 1, 32.0, 0.8),
    ],
    "revenue_rollup_by_place": [
        ("zip", "AA", "x", "z1", 2, 1, 78.0, 39.0),
        ("zip", "BB", "y", "z2", 1, 1, 8.0, 8.0),
        ("city", "AA", "x", None, 2, 1, 78.0, 39.0),
        ("city", "BB", "y", None, 1, 1, 8.0, 8.0),
        ("state", "AA", None, None, 2, 1, 78.0, 39.0),
        ("state", "BB", None, None, 1, 1, 8.0, 8.0),
        ("total", None, None, None, 3, 2, 86.0, 86 / 3),
    ],
    "revenue_trend": [
        (SUNDAY, 46.0, 46.0, 46.0, None),
        (MONDAY, 0.0, 23.0, 46.0, None),
        (FEBRUARY, 40.0, 86 / 3, 86.0, None),
    ],
    "top_products_per_category": [
        ("jeux", 1, "p1", 3, 3000),
        ("outils", 1, "p2", 2, 5600),
    ],
    "seller_scorecard": [
        ("s1", "AA", 3, 30.0, 2, 1, 1.0, 1.5),
        ("s2", "BB", 2, 56.0, 2, 2, 0.5, 8 / 3),
    ],
    "shipping_lanes": [
        ("AA", "AA", 2, 2.0, 1, 1, 2.0, 1.0),
        ("AA", "BB", 1, 1.0, 1, 0, None, None),
        ("BB", "AA", 2, 6.0, 2, 2, 3.0, 0.5),
    ],
    "cohort_retention": [
        (JANUARY, 0, 1, 1, 1.0, 46.0),
        (JANUARY, 1, 1, 1, 1.0, 32.0),
        (FEBRUARY, 0, 1, 1, 1.0, 8.0),
    ],
    "customer_identity_groups": [
        ("u1", "u1", 1, 2),
        ("u2", "u2", 2, 1),
        ("u3", "u2", 2, 1),
    ],
    "review_score_by_delay": [
        ("late_0_3", 2, 1, 1.5, 1.0),
        ("on_time", 1, 1, 5.0, 0.0),
    ],
    "fulfilment_stage_times": [("AA", "total", 2, 3.0, 3.0, 3.8)],
    "open_order_backlog": [(SUNDAY, 1, 0), (MONDAY, 1, 1), (FEBRUARY, 2, 0)],
    "delivery_by_distance": [
        (0, 2, 0.0, 1.0, 2.0, 1.0),
        (250, 2, THREE_DEGREES_KM, 3.0, 3.0, 0.5),
    ],
}


def parse_table(text):
    header, *rows = (line.split() for line in text.strip().splitlines())
    return [dict(zip(header, values)) for values in rows]


@pytest.fixture(scope="module")
def three_orders(tmp_path_factory):
    tables = {name: parse_table(text) for name, text in TABLES.items()}
    return write_export(tmp_path_factory.mktemp("orders"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, three_orders, name):
    assert_same_rows(
        getattr(queries, name)(spark, three_orders).collect(), EXPECTED[name]
    )
