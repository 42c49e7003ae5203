"""Market basket analysis of co-purchased products.

A single wholesale order can contain most of the catalogue, making it infeasible to enumerate its
pairs. Rather than capping basket size, pairs are generated only for products in multiple baskets.
Each product's largest basket (``home``) is skipped and only probed for pairs found in other
baskets. Neighbours are counted per equivalence class of products that share the same large baskets.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from lakemart.operators.combine import sum_by_key, join_dimension, spread
from lakemart.sources.scratch import ScratchTables, materialize

# Baskets above this size count as large and are split into blocks to spread pairing across tasks.
BLOCK_SIZE = 256

CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Baskets:
    """The distinct products in each order.

    Baskets and products get numeric surrogate keys, which shuffle much faster than the original
    ids. The keys are nondeterministic, so they are materialized before use.

    Attributes:
        sizes: The ``basket`` key and ``size`` of each order.
        contents: ``basket``, ``size`` and ``product_id``.
        products: One row per product with its surrogate key (``product``), basket count
            (``baskets``), multi-product basket count (``shared``), largest basket (``home`` and
            ``home_size``) and total co-occurrence count (``strength``).
    """

    sizes: DataFrame
    contents: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> Self:
        """Build baskets from typed items, deduplicating by order and product."""
        pairs = materialize(items.select("order_id", "product_id").dropna().distinct())
        sizes = pairs.groupBy("order_id").agg(expr("count(*) AS size"))
        sizes = materialize(sizes.withColumn("basket", monotonically_increasing_id()))
        contents = materialize(
            join_dimension(pairs, sizes, "order_id").drop("order_id")
        )
        products = contents.groupBy("product_id").agg(
            expr("count(*) AS baskets"),
            expr("count_if(size > 1) AS shared"),
            expr("max_by(basket, size) AS home"),
            expr("max(size) AS home_size"),
            expr("sum(size - 1) AS strength"),
        )
        products = materialize(
            products.withColumn("product", monotonically_increasing_id())
        )
        return cls(sizes, contents, products)

    def recurring(self) -> Self:
        """Rebuild the baskets using only products that appear in more than one basket."""
        recurring_products = self.products.filter("baskets > 1").select("product_id")
        recurring_items = join_dimension(
            self.contents, recurring_products, "product_id"
        )
        return type(self).of(recurring_items.withColumnRenamed("basket", "order_id"))

    def meetings_away(self) -> DataFrame:
        """Return co-occurrences with a higher-id ``partner`` outside each product's largest basket."""
        shared_items = self.contents.filter("size > 1")
        largest_baskets = self.products.select("product_id", "home")
        probe_items = join_dimension(
            shared_items, largest_baskets, "product_id"
        ).filter("basket <> home")
        return _meetings(probe_items, shared_items).filter("product_id < partner")

    def classes(self) -> DataFrame:
        """Group products in large baskets into equivalence classes by their set of large baskets.

        ``class`` is the group's smallest product id. Sets are compared by two sums of 64-bit hashes.
        """
        hash_sums = ", ".join(
            f"sum(CAST(xxhash64({seed}, basket) AS decimal(19)))" for seed in (1, 2)
        )
        large_baskets = self.contents.filter(f"size > {BLOCK_SIZE}")
        signatures = large_baskets.groupBy("product_id").agg(
            expr(f"struct({hash_sums}) AS held_by")
        )
        class_ids = signatures.groupBy("held_by").agg(expr("min(product_id) AS class"))
        return join_dimension(signatures, class_ids, "held_by").drop("held_by")

    def class_meetings(self, classes: DataFrame) -> DataFrame:
        """Return one row per ``class``, ``other_class`` and large basket containing both."""
        class_ids = classes.filter("product_id = class").select("product_id")
        items = join_dimension(
            self.contents.filter(f"size > {BLOCK_SIZE}"), class_ids, "product_id"
        ).drop("size")
        class_baskets = join_dimension(
            items, items.groupBy("basket").agg(expr("count(*) AS size")), "basket"
        )
        return _meetings(class_baskets, class_baskets).selectExpr(
            "product_id AS class", "partner AS other_class"
        )

    def neighbours(self) -> DataFrame:
        """Count distinct co-purchased products per product. Only small baskets expand to product pairs."""
        classes = materialize(self.classes())
        class_pairs = materialize(self.class_meetings(classes).distinct())
        partner_classes = classes.selectExpr(
            "product_id AS partner", "class AS other_class"
        )
        adjacent_sizes = join_dimension(
            class_pairs, partner_classes.groupBy("other_class").count(), "other_class"
        )
        class_degrees = adjacent_sizes.groupBy("class").agg(
            expr("sum(count) - 1 AS neighbours")
        )

        small_baskets = self.contents.filter(f"size BETWEEN 2 AND {BLOCK_SIZE}")
        cooccurrences = _meetings(small_baskets, small_baskets).filter(
            "product_id <> partner"
        )
        pairs = cooccurrences.select("product_id", "partner").distinct()
        labelled_pairs = pairs.join(classes, "product_id", "left").join(
            partner_classes, "partner", "left"
        )
        uncounted_pairs = labelled_pairs.join(
            class_pairs, ["class", "other_class"], "left_anti"
        )
        parts = join_dimension(
            classes, class_degrees, "class"
        ), uncounted_pairs.withColumn("neighbours", lit(1))
        return sum_by_key(
            (part.select("product_id", "neighbours") for part in parts), ["product_id"]
        )


def _meetings(probe_items: DataFrame, contents: DataFrame) -> DataFrame:
    """Pair each probe item with every ``partner`` in its basket, salting the join by block."""
    num_blocks = f"ceil(size / {BLOCK_SIZE})"
    partners = contents.selectExpr(
        "basket",
        "product_id AS partner",
        f"pmod(xxhash64(product_id), {num_blocks}) + 1 AS block",
    )
    replicated = probe_items.selectExpr(
        "*", f"explode(sequence(1, {num_blocks})) AS block"
    )
    return spread(replicated, "basket", "block").join(partners, ["basket", "block"])


def find_co_purchased_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that share at least two orders, with support, confidence and lift."""
    all_baskets = Baskets.of(items)
    basket_count = all_baskets.sizes.selectExpr("count(*)").scalar()
    baskets = all_baskets.recurring()
    pair_counts = (
        baskets.meetings_away().groupBy("product_id", "home", "partner").count()
    )
    basket_lookup = baskets.contents.selectExpr(
        "basket AS home", "product_id AS partner", "1 at_home"
    )
    pairs = (
        join_dimension(pair_counts, basket_lookup, ["home", "partner"], "left")
        .selectExpr("product_id", "partner", "count + coalesce(at_home, 0)")
        .toDF("product_a", "product_b", "orders_both")
        .filter("orders_both >= 2")
    )
    for side in "ab":
        order_counts = baskets.products.selectExpr(
            f"product_id AS product_{side}", f"baskets AS orders_{side}"
        )
        pairs = join_dimension(pairs, order_counts, f"product_{side}")
    return pairs.withColumn("all_baskets", basket_count).selectExpr(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "orders_both / all_baskets AS support",
        "orders_both / orders_a AS confidence",
        "double(orders_both) * all_baskets / (double(orders_a) * orders_b) AS lift",
    )


def compute_product_pagerank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of orders its products share.

    Product-to-product edges are never built. Each iteration sums contributions per basket and
    propagates the sums back to the products, which is linear in the number of items. A synthetic
    basket per product, with a negative weight, cancels the product's contribution to itself.
    """
    baskets = Baskets.of(items)
    products = baskets.products.filter("strength > 0")
    uniform_score = 1 / max(products.count(), 1)

    basket_edges = join_dimension(
        baskets.contents.filter("size > 1"), products, "product_id"
    )
    correction_edges = products.selectExpr(
        "product", "strength", "-1 - product AS basket", "-shared AS draws"
    )
    edges = basket_edges.selectExpr(
        "product", "strength", "basket", "1L AS draws"
    ).unionByName(correction_edges)
    edges = materialize(edges)

    scores = products.selectExpr("product", f"{uniform_score}D AS score")
    contribution_sum = expr("sum(score / strength) AS held")
    updated_score = expr(
        f"{(1 - damping) * uniform_score}D + {damping}D * sum(held * draws) AS score"
    )
    scratch, checkpoint = ScratchTables(), scores
    for iteration in range(1, iterations + 1):
        basket_totals = (
            join_dimension(edges, scores, "product")
            .groupBy("basket")
            .agg(contribution_sum)
        )
        scores = (
            join_dimension(edges, basket_totals, "basket")
            .groupBy("product")
            .agg(updated_score)
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = scratch.store(scores)
            scratch.release(checkpoint)
            checkpoint = scores

    scored_products = products.join(baskets.neighbours(), "product_id").join(
        scores, "product"
    )
    return scored_products.select("product_id", "neighbours", "score")
