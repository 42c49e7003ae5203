"""Product recommendations based on category affinity.

Most buyers have only one order, which is too sparse to learn latent factors, but they do make
repeat purchases within a category. Purchase probability is modelled as the person's category
affinity, smoothed towards the global prior, times the product's share within that category.

Candidate generation avoids scoring the full catalogue. The best unpurchased products are always
near the top of a popularity ranking (the ``shelf`` column): either one for a category the person
has bought from, or the global one. Taking the top N of each ranking, plus one extra candidate per
product already purchased, yields the exact top N.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lakemart.analytics.buyers import PERSON_KEY, map_accounts_to_persons
from lakemart.marts.measures import filter_dated_orders
from lakemart.operators.combine import join_dimension, spread
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.sources.scratch import materialize

# Weight of the global prior, expressed as a number of the person's own purchases.
PRIOR_PURCHASES = 2

# Long candidate lists, such as a reseller's, are split across tasks in chunks of this many ranks.
STRETCH = 4096


def get_purchases_before(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the distinct products each person bought before the cutoff, with their category."""
    past_orders = filter_dated_orders(orders).filter(
        f"order_purchase_date < DATE '{cutoff}'"
    )
    order_buyers = join_dimension(
        past_orders, map_accounts_to_persons(customers), "customer_id"
    ).selectExpr("order_id", PERSON_KEY)
    purchases = join_dimension(
        items.filter("product_id IS NOT NULL"), order_buyers, "order_id"
    )
    categories = products.selectExpr("product_id", "product_category_name AS category")
    return join_dimension(
        purchases.select(PERSON_KEY, "product_id").distinct(),
        categories,
        "product_id",
        "left",
    )


def recommend_products(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return up to ``top_n`` of the highest-scoring unpurchased products for each person."""
    purchases = materialize(purchases)
    ranking_groups_expr = (
        "explode(array_compact(array('all', 'category ' || category))) AS shelf"
    )
    group_purchases = purchases.selectExpr(
        PERSON_KEY, "product_id", ranking_groups_expr
    )
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        expr("count(*) AS buyers")
    )
    rankings = RangePartitionedRows.of(
        popularity, ["shelf"], [desc("buyers"), "product_id"]
    )
    ranking_groups = rankings.rows().groupBy("shelf")
    group_totals = ranking_groups.agg(
        expr("sum(buyers) AS volume"), expr("count(*) AS stocked")
    )

    prior = PRIOR_PURCHASES / max(purchases.count(), 1)
    affinities = join_dimension(
        group_purchases.groupBy(PERSON_KEY, "shelf").count(), group_totals, "shelf"
    ).selectExpr(
        PERSON_KEY,
        "shelf",
        f"if(shelf = 'all', 0, count / volume) + {prior}D AS liking",
        f"least(count + {top_n}, stocked) AS depth",
    )
    chunks = affinities.selectExpr(
        "*", f"explode(sequence(1, depth, {STRETCH})) AS start"
    )
    ranks_expr = (
        f"explode(sequence(start, least(start + {STRETCH - 1}, depth))) AS place"
    )
    candidate_ranks = spread(chunks, PERSON_KEY, "shelf", "start").selectExpr(
        "*", ranks_expr
    )
    score_window = f"PARTITION BY {PERSON_KEY} ORDER BY score DESC, product_id"
    return (
        join_dimension(
            candidate_ranks,
            rankings.with_running_totals({"place": "1L"}).rows(),
            ["shelf", "place"],
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(expr("max(liking * buyers) AS score"))
        .join(purchases, [PERSON_KEY, "product_id"], "left_anti")
        .selectExpr(
            PERSON_KEY, f"row_number() OVER ({score_window}) AS position", "product_id"
        )
        .filter(f"position <= {top_n}")
    )
