"""Revenue by time, location, category and product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lakemart.functions.money import share, total
from lakemart.marts.measures import (
    filter_dated_orders,
    select_order_dates,
    aggregate_order_totals,
    with_item_total,
)
from lakemart.marts.revenue import aggregate_daily_sales
from lakemart.operators.calendar import fill_date_gaps
from lakemart.operators.combine import join_dimension
from lakemart.operators.ordered import RangePartitionedRows

UNKNOWN_CATEGORY = "unknown"

# A product gets the first class whose threshold exceeds the revenue share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def get_category_labels(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's ``category`` in English, falling back to the untranslated name."""
    translations = categories.select(
        "product_category_name", "product_category_name_english"
    )
    return join_dimension(
        products, translations, "product_category_name", "left"
    ).selectExpr(
        "product_id",
        "coalesce(product_category_name_english, product_category_name) AS category",
    )


def revenue_by_category_month(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate units, orders and revenue by month and category (``unknown`` if the lookup fails)."""
    labels = get_category_labels(products, categories)
    order_category_totals = (
        join_dimension(with_item_total(items), labels, "product_id", "left")
        .groupBy(
            "order_id", expr(f"coalesce(category, '{UNKNOWN_CATEGORY}') AS category")
        )
        .agg(expr("count(*) AS units"), expr("sum(item_total) AS revenue"))
    )
    return (
        order_category_totals.join(select_order_dates(orders), "order_id")
        .groupBy(
            expr("trunc(order_purchase_date, 'month') AS purchase_month"), "category"
        )
        .agg(
            expr("sum(units) AS units"),
            expr("count(*) AS orders"),
            expr("coalesce(sum(revenue), 0) AS revenue"),
        )
        .selectExpr("*", "sum(revenue) OVER (PARTITION BY purchase_month) AS of_month")
        .withColumn("revenue_share", share("revenue", "of_month"))
        .withColumn("revenue", expr("double(revenue)"))
        .drop("of_month")
    )


def revenue_rollup_by_place(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up orders, persons, revenue and average order value by zip prefix, city and state.

    Includes a grand total. ``level`` distinguishes subtotal rows from rows with a null location.
    """
    location_cols = ("customer_state", "customer_city", "customer_zip_code_prefix")
    account_totals = (
        orders.join(aggregate_order_totals(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(expr("count(*) AS orders"), expr("sum(revenue) AS revenue"))
    )
    return (
        account_totals.join(customers, "customer_id", "left")
        .rollup(*location_cols)
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'zip', 'city', 'state', 'total') AS level"
            ),
            expr("sum(orders) AS orders"),
            expr("count(DISTINCT customer_unique_id) AS persons"),
            total("revenue").alias("revenue"),
        )
        .filter("orders > 0")
        .selectExpr(
            "level",
            *location_cols,
            "orders",
            "persons",
            "revenue",
            "revenue / orders AS aov",
        )
    )


def aggregate_daily_state_revenue(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum ``revenue`` per ``customer_state`` (including null) and purchase ``day`` with orders."""
    order_totals = filter_dated_orders(orders).join(
        aggregate_order_totals(items), "order_id", "left"
    )
    return (
        join_dimension(
            order_totals,
            customers.select("customer_id", "customer_state"),
            "customer_id",
            "left",
        )
        .groupBy("customer_state", expr("order_purchase_date AS day"))
        .agg(total("revenue").alias("revenue"))
    )


def revenue_trend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day moving average, running total and prior-year value.

    The prior-year value uses a 364-day lag so that it falls on the same weekday.
    """
    daily_revenue = fill_date_gaps(
        aggregate_daily_sales(items, orders).drop("units"), "order_purchase_date"
    )
    order_by_date = "ORDER BY order_purchase_date"
    window_7d = f"OVER ({order_by_date} ROWS 6 PRECEDING)"
    return daily_revenue.selectExpr(
        "order_purchase_date",
        "double(revenue) AS revenue",
        f"double(sum(revenue) {window_7d}) / count(*) {window_7d} AS revenue_7d_mean",
        f"double(sum(revenue) OVER ({order_by_date})) AS cumulative_revenue",
        f"double(lag(revenue, 364) OVER ({order_by_date})) AS revenue_year_before",
    ).orderBy("order_purchase_date")


def aggregate_product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``revenue_cents`` per product, over items with a matching order."""
    return (
        join_dimension(with_item_total(items), orders.select("order_id"), "order_id")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS units"),
            expr("coalesce(sum(item_cents), 0) AS revenue_cents"),
        )
    )


def top_products_per_category(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N products by revenue per category. Each task shuffles only its local top N."""
    rank_window = (
        "PARTITION BY product_category_name ORDER BY revenue_cents DESC, product_id"
    )
    return (
        aggregate_product_sales(items, orders)
        .join(products, "product_id", "left")
        .selectExpr(
            "product_category_name",
            f"row_number() OVER ({rank_window}) AS sales_rank",
            "product_id",
            "units",
            "revenue_cents",
        )
        .filter(f"sales_rank <= {top_n}")
    )


def classify_products_abc(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and add their cumulative share and ABC class."""
    product_revenue = (
        aggregate_product_sales(items, orders).filter("revenue_cents > 0").drop("units")
    )
    ranking = RangePartitionedRows.of(
        product_revenue, [], [desc("revenue_cents"), "product_id"]
    )
    total_revenue = (
        ranking.rows().selectExpr("CAST(sum(revenue_cents) AS decimal(19))").scalar()
    )
    preceding_revenue = "CAST(cumulative - revenue_cents AS decimal(19))"
    when_clauses = " ".join(
        f"WHEN {preceding_revenue} * 100 < overall * {percentage} THEN '{name}'"
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return (
        ranking.with_running_totals({"sales_rank": "1L", "cumulative": "revenue_cents"})
        .rows()
        .withColumn("overall", total_revenue)
        .selectExpr(
            "product_id",
            "revenue_cents",
            "sales_rank",
            "cumulative / double(overall) AS cumulative_share",
            f"CASE {when_clauses} ELSE 'C' END AS abc_class",
        )
    )
