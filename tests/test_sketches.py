"""Tests that sketch estimates match the exact results within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from lakemart.definitions import expand_definitions
from lakemart.sketches import distributions, queries
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["large_data", "odd_data", "no_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_customers_by_state(spark, data_dir):
    query = """SELECT customer_state, count(DISTINCT customer_unique_id) FROM {{ typed_customers }}
               WHERE customer_state IS NOT NULL GROUP BY ROLLUP (customer_state)"""
    expected = dict(fetch_sql_rows(expand_definitions(query), data_dir))
    actual = queries.approx_customers_by_state(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert all(is_close(estimate, expected[state]) for state, estimate in actual)


def test_approx_delivery_quantiles(spark, data_dir):
    durations = defaultdict(list)
    orders_sql = """SELECT order_purchase_date, delivery_days FROM {{ conform_orders }}
                    WHERE delivery_days IS NOT NULL ORDER BY delivery_days"""
    for purchase_date, delivery_days in fetch_sql_rows(
        expand_definitions(orders_sql), data_dir
    ):
        durations[purchase_date.replace(day=1)].append(delivery_days)
        durations[None].append(delivery_days)

    actual = queries.approx_delivery_quantiles(spark, data_dir).collect()
    assert len(actual) == len(durations)
    for month, count, *estimates in actual:
        assert count == len(durations[month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                durations[month][min_rank - 1]
                <= estimate
                <= durations[month][max_rank - 1]
            )


def test_frequent_products_and_sellers(spark, data_dir):
    rows = queries.frequent_products_and_sellers(spark, data_dir).collect()
    actual = {(row.kind, row.id): row for row in rows}
    for kind in ("product", "seller"):
        query = f"""SELECT {kind}_id, count(*), sum(count(*)) OVER () FROM {{{{ typed_items }}}}
                    WHERE {kind}_id IS NOT NULL GROUP BY {kind}_id"""
        for entity_id, count, total in fetch_sql_rows(
            expand_definitions(query), data_dir
        ):
            if row := actual.pop((kind, entity_id), None):
                assert row.total_rows == total and count >= 0.0025 * total
                assert abs(row.rows_estimate - count) <= 0.0025 * total
            else:
                assert count < 0.005 * total
    assert not actual


def test_frequent_ids_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 410 = 1 THEN 'out' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(
        f"{id_expr} AS product_id", "string(NULL) AS seller_id"
    )
    assert [row.id for row in distributions.frequent_ids(df).collect()] == ["in"]
