"""Order fulfilment analytics: stage durations, backlog and the effect of delays on reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    seconds_to_days,
    weighted_mean_days,
)
from lakemart.marts.delivery import DURATION_BUCKET_SECONDS
from lakemart.marts.measures import (
    NOT_ABANDONED,
    filter_dated_orders,
    aggregate_order_scores,
)
from lakemart.operators.arrivals import get_latest_records
from lakemart.operators.calendar import fill_date_gaps
from lakemart.operators.combine import join_dimension
from lakemart.operators.quantiles import MEDIAN, quantile_position, values_at_positions

# Start and end timestamp columns of each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}

# Inclusive upper bound of each delay band, in days past the estimated delivery date.
DELAY_BANDS = {"on_time": 0, "late_0_3": 3, "late_3_7": 7}

_SENTINEL_DATE = "DATE '9999-01-01'"


def compute_stage_duration_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration per stage and customer state."""
    stack_args = ", ".join(f"'{stage}', {stage}" for stage in STAGES)
    durations = (
        join_dimension(
            orders.withColumns(
                {stage: elapsed_seconds(*bounds) for stage, bounds in STAGES.items()}
            ),
            customers.select("customer_id", "customer_state"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_state", f"stack({len(STAGES)}, {stack_args}) AS (stage, seconds)"
        )
        .filter("seconds IS NOT NULL")
        .groupBy("customer_state", "stage", "seconds")
        .count()
    )
    group_cols = ["customer_state", "stage"]
    positions = {"median": MEDIAN, "p90": quantile_position(0.9)}
    quantiles = values_at_positions(
        durations, group_cols, "seconds", positions, DURATION_BUCKET_SECONDS
    )
    means = durations.groupBy(*group_cols).agg(
        weighted_mean_days("seconds", weight="count").alias("mean")
    )
    return (
        quantiles.unionByName(means, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            expr("max(n) AS orders"),
            expr("max(mean) AS avg_days"),
            seconds_to_days("max(median)").alias("median_days"),
            seconds_to_days("max(p90)").alias("p90_days"),
        )
    )


def open_order_backlog(order_versions: DataFrame) -> DataFrame:
    """Count open and overdue orders at the end of each day from the first purchase to the last.

    Takes all typed order rows and uses the latest record per order, as earlier ones lack the
    delivery date. Rather than exploding to one row per open day, each order emits +1 when it opens
    or becomes due and -1 when it is delivered. The backlog is the running total of these deltas.
    """
    latest_orders = get_latest_records(
        order_versions.filter("order_id IS NOT NULL"), ["order_id"]
    )
    intervals = filter_dated_orders(latest_orders.filter(NOT_ABANDONED)).selectExpr(
        "order_purchase_date AS opens",
        f"greatest(opens, coalesce(date(order_delivered_customer_date), {_SENTINEL_DATE})) AS closes",
        "greatest(opens, least(date(order_estimated_delivery_date), closes)) AS falls_due",
    )
    events = "opens, 1, 0, falls_due, 0, 1, closes, -1, -1"
    daily_deltas = (
        intervals.selectExpr(f"stack(3, {events}) AS (backlog_date, opened, fell_due)")
        .groupBy("backlog_date")
        .agg(
            expr("sum(opened) AS opened"),
            expr("sum(fell_due) AS fell_due"),
            expr("any(opened > 0) AS has_purchase"),
        )
        .selectExpr(
            "*", "max(if(has_purchase, backlog_date, NULL)) OVER () AS last_purchase"
        )
        .filter("backlog_date <= last_purchase")
        .drop("has_purchase", "last_purchase")
    )
    return fill_date_gaps(daily_deltas, "backlog_date").selectExpr(
        "backlog_date",
        "sum(opened) OVER (ORDER BY backlog_date) AS open_orders",
        "sum(fell_due) OVER (ORDER BY backlog_date) AS overdue_orders",
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by delay band, measured from the estimated delivery date."""
    when_clauses = " ".join(
        f"WHEN delay <= {days * SECONDS_PER_DAY} THEN '{band}'"
        for band, days in DELAY_BANDS.items()
    )
    delay_band = f"""CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
        WHEN delay IS NULL THEN 'no_estimate' {when_clauses} ELSE 'late_over_7' END AS delay_band"""
    delay = elapsed_seconds(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return (
        orders.withColumn("delay", delay)
        .join(aggregate_order_scores(reviews), "order_id")
        .groupBy(expr(delay_band))
        .agg(
            expr("sum(scored) AS reviews"),
            expr("count(*) AS orders"),
            expr("sum(points) / sum(scored) AS avg_review_score"),
            expr("sum(low) / sum(scored) AS low_share"),
        )
    )
