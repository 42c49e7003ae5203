"""Test market basket analyses against reference implementations that enumerate every pair."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from lakemart.analytics import baskets, queries
from lakemart.definitions import load_definition
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.odd_tables import write_export


def pagerank_over_all_pairs(basket_items):
    products_by_order = defaultdict(list)
    for order, product in basket_items:
        products_by_order[order].append(product)
    weights = defaultdict(Counter)
    for products in products_by_order.values():
        for src, dst in permutations(products, 2):
            weights[src][dst] += 1

    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(20):
        contributions = {
            product: scores[product] / weights[product].total() for product in weights
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85
            * sum(
                contributions[neighbour] * weight for neighbour, weight in edges.items()
            )
            for product, edges in weights.items()
        }
    return [
        (product, len(weights[product]), score) for product, score in scores.items()
    ]


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "no_data"])
def test_pagerank_matches_all_pairs_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = pagerank_over_all_pairs(
        fetch_sql_rows(load_definition("basket_contents"), data_dir)
    )
    assert_same_rows(queries.product_pagerank(spark, data_dir).collect(), expected)


def test_large_overlapping_baskets_are_paired_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 8)
    rng = random.Random(6)
    rows = [
        {"order_id": f"o{order}", "product_id": f"p{product}"}
        for order, size in enumerate([60, 60, 40, 1, *[3] * 30])
        for product in rng.sample(range(90), size)
    ]
    data_dir = write_export(tmp_path, {"items": rows})
    actual_df = queries.products_bought_together(spark, data_dir)
    assert_matches_sql(actual_df, load_definition("products_bought_together"), data_dir)
    expected = pagerank_over_all_pairs(
        fetch_sql_rows(load_definition("basket_contents"), data_dir)
    )
    assert_same_rows(queries.product_pagerank(spark, data_dir).collect(), expected)


def test_full_catalogue_order_avoids_pair_explosion(spark):
    wholesale_df = spark.range(100_000).selectExpr(
        "'wholesale' AS order_id", "string(id) AS product_id"
    )
    retail_df = spark.range(100_000).selectExpr("string(id div 2)", "string(id)")
    pairs_df = baskets.find_co_purchased_pairs(wholesale_df.union(retail_df))
    assert dict(pairs_df.groupBy("orders_both").count().collect()) == {2: 50_000}


def make_overlapping_orders(spark, size, overlap):
    first_order_df = spark.range(size).selectExpr(
        "'one' AS order_id", "string(id) AS product_id"
    )
    second_order_df = spark.range(size - overlap, 2 * size - overlap).selectExpr(
        "'two'", "string(id)"
    )
    return first_order_df.union(second_order_df)


def test_prunes_candidate_pairs_that_cannot_qualify(spark):
    items_df = make_overlapping_orders(spark, size=5000, overlap=100)
    assert baskets.Baskets.of(items_df).recurring().meetings_away().count() == 4950
    assert baskets.find_co_purchased_pairs(items_df).count() == 4950


def test_neighbours_in_large_overlapping_orders_are_counted_by_equivalence_class(spark):
    order_baskets = baskets.Baskets.of(
        make_overlapping_orders(spark, size=60_000, overlap=20_000)
    )
    assert order_baskets.class_meetings(order_baskets.classes()).count() == 8
    degree_counts = dict(
        order_baskets.neighbours().groupBy("neighbours").count().collect()
    )
    assert degree_counts == {59_999: 80_000, 99_999: 20_000}
