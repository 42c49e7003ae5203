"""Person-level analytics. One person (``customer_unique_id``) can have many accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.money import total
from lakemart.marts.measures import filter_dated_orders, aggregate_order_totals
from lakemart.operators.combine import join_dimension
from lakemart.operators.components import connected_components
from lakemart.operators.quantiles import values_at_positions
from lakemart.sources.scratch import materialize

PERSON_KEY = "customer_unique_id"

# Maps each score to its underlying measure, signed so that higher is better.
RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "spend_score": "spend_cents",
}
RFM_QUANTILES = 5


def map_accounts_to_persons(customers: DataFrame) -> DataFrame:
    """Map each account to its person id, excluding accounts where that id is null."""
    return customers.filter(f"{PERSON_KEY} IS NOT NULL").selectExpr(
        "customer_id", PERSON_KEY
    )


def aggregate_buyer_totals(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate dated orders per person: ``recency_days``, ``orders``, ``spend``, ``spend_cents``.

    Recency is relative to the latest purchase date across all persons. Orders are pre-aggregated
    per account before the customer join, so a reseller's account joins as a single row.
    """
    account_totals = (
        filter_dated_orders(orders)
        .join(aggregate_order_totals(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("max(order_purchase_date) AS last_day"),
            expr("count(*) AS orders"),
            expr("sum(revenue) AS spend"),
            expr("sum(revenue_cents) AS spend_cents"),
        )
    )
    person_totals = materialize(
        account_totals.join(map_accounts_to_persons(customers), "customer_id")
        .groupBy(PERSON_KEY)
        .agg(
            expr("max(last_day) AS last_day"),
            expr("sum(orders) AS orders"),
            total("spend").alias("spend"),
            expr("coalesce(sum(spend_cents), 0) AS spend_cents"),
        )
    )
    return person_totals.withColumn(
        "today", person_totals.selectExpr("max(last_day)").scalar()
    ).selectExpr(
        PERSON_KEY,
        "datediff(today, last_day) AS recency_days",
        "orders",
        "spend",
        "spend_cents",
    )


def compute_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5 to the output of :func:`aggregate_buyer_totals`.

    A score exceeds ``k`` when at least ``k`` fifths of persons rank strictly lower, which holds
    exactly when the value exceeds the ``k``-th quintile's upper bound. Four exact cutoffs per
    measure therefore avoid a global ranking.
    """
    cutoff_positions = {
        f"cut_{k}": f"(n * {k} + {RFM_QUANTILES - 1}) div {RFM_QUANTILES} - 1"
        for k in range(1, RFM_QUANTILES)
    }
    measures = ", ".join(
        f"'{name}', bigint({measure})" for name, measure in RFM_MEASURES.items()
    )
    values = buyers.selectExpr(f"explode(map({measures})) AS (score, value)")
    counts = values.groupBy("score", "value").count()
    cutoffs = values_at_positions(
        counts, ["score"], "value", cutoff_positions, bucket_widths=[4096]
    ).selectExpr(
        f"map_from_entries(collect_list(struct(score, array({', '.join(cutoff_positions)}))))"
    )
    return buyers.withColumn("cuts", cutoffs.scalar()).selectExpr(
        PERSON_KEY,
        "recency_days",
        "orders",
        "spend_cents",
        *(
            f"1 + size(filter(cuts['{name}'], cut -> cut < {measure})) AS {name}"
            for name, measure in RFM_MEASURES.items()
        ),
    )


def cohort_retention(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute active persons, retention and revenue by first-purchase month and months elapsed.

    Orders are pre-aggregated, so each person's window partition has only one row per month.
    """
    account_months = (
        filter_dated_orders(orders)
        .join(aggregate_order_totals(items), "order_id", "left")
        .groupBy("customer_id", expr("trunc(order_purchase_date, 'month') AS month"))
        .agg(expr("sum(revenue) AS revenue"))
    )
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        account_months.join(map_accounts_to_persons(customers), "customer_id")
        .groupBy(PERSON_KEY, "month")
        .agg(expr("sum(revenue) AS revenue"))
        .selectExpr("*", f"min(month) OVER (PARTITION BY {PERSON_KEY}) AS cohort_month")
        .groupBy("cohort_month", expr(f"{months_since} AS months_since"))
        .agg(expr("count(*) AS active_persons"), total("revenue").alias("revenue"))
        .selectExpr(
            "*", "max(active_persons) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_persons",
            "active_persons / cohort_size AS retention",
            "revenue",
        )
    )


def resolve_identities(customer_versions: DataFrame) -> DataFrame:
    """Group person ids that are transitively connected through shared accounts.

    Takes all typed customer rows. Each person is linked to the smallest person id on the account
    rather than to every other one, so the edge count is linear in the number of account holders.
    """
    account_persons = customer_versions.select("customer_id", PERSON_KEY).distinct()
    account_persons = account_persons.filter(
        f"customer_id <> '' AND {PERSON_KEY} <> ''"
    )
    anchors = account_persons.groupBy("customer_id").agg(
        expr(f"min({PERSON_KEY}) AS anchor")
    )
    edges = materialize(
        join_dimension(account_persons, anchors, "customer_id")
        .groupBy(PERSON_KEY, "anchor")
        .count()
    )

    components = connected_components(edges.drop("count")).withColumnRenamed(
        "node", PERSON_KEY
    )
    members = (
        edges.groupBy(PERSON_KEY)
        .agg(expr(f"sum(if({PERSON_KEY} = anchor, count, 0)) AS anchored_accounts"))
        .join(components, PERSON_KEY, "left")
        .selectExpr(
            PERSON_KEY,
            f"coalesce(component, {PERSON_KEY}) AS group_id",
            "anchored_accounts",
        )
    )
    groups = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("sum(anchored_accounts) AS group_accounts")
    )
    return join_dimension(members, groups, "group_id").select(
        PERSON_KEY, "group_id", "group_size", "group_accounts"
    )
