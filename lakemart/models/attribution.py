"""Attribute revenue to marketing channels with a regional marketing mix model.

Campaign spend varies by state and day. Each state's daily revenue is regressed on its spend
exposure, with a fixed effect for each combination of state, month and weekday, so that growth and
seasonality are not attributed to campaigns. Each channel has its own term. The model measures
association and is no substitute for an experiment; the standard error indicates the uncertainty
of each channel's estimate.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakemart.catalog import MARKETING
from lakemart.functions.casts import to_number, to_time
from lakemart.functions.text import strip_sql
from lakemart.operators.combine import sum_by_key, union_by_name
from lakemart.sources.literals import literal_table
from lakemart.sources.scratch import materialize

# Fraction of a day's spend that takes effect at each daily lag, starting at lag 0.
ADSTOCK_WEIGHTS = np.array([8, 4, 2, 1]) / 15

# Revenue is the last term in the moment matrix.
REVENUE_TERM = -1


def aggregate_campaign_spend(marketing: DataFrame) -> DataFrame:
    """Sum raw report ``spend`` per ``channel``, ``state`` (null for all states) and ``day``.

    Duplicate rows are counted once. Channels and states are matched case-insensitively.
    """
    return (
        marketing.selectExpr(*MARKETING.columns)
        .distinct()
        .withColumns({"time": to_time("campaign_date"), "spend": to_number("spend")})
        .filter("time IS NOT NULL AND spend BETWEEN 0 AND 1e12")
        .groupBy(
            F.expr(
                f"coalesce(nullif(lower({strip_sql('channel')}), ''), 'unknown') AS channel"
            ),
            F.expr(f"nullif(upper({strip_sql('target_state')}), '') AS state"),
            F.expr("date(time) AS day"),
        )
        .agg(F.expr("sum(spend) AS spend"))
    )


def attribute_revenue(spend: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Compute spend, attributed revenue and the channel's return on spend per day and channel.

    Args:
        spend: The result of :func:`aggregate_campaign_spend`.
        daily_revenue: ``revenue`` per ``customer_state`` and ``day``.
    """
    spark = spend.sparkSession
    weights = ", ".join(f"{weight}D" for weight in ADSTOCK_WEIGHTS)
    exposure = materialize(
        spend.selectExpr(
            "*", f"posexplode(array({weights})) AS (lag, weight)"
        ).selectExpr(
            "channel",
            "state",
            "date_add(day, lag) AS day",
            "if(lag = 0, spend, 0) AS spent",
            "spend * weight AS effective",
        )
    )
    sales = daily_revenue.groupBy(
        F.expr("coalesce(upper(customer_state), '') AS state"), "day"
    )
    sales = materialize(sales.agg(F.expr("sum(revenue) AS revenue")))

    channels = sorted(
        row.channel for row in exposure.select("channel").distinct().collect()
    )
    terms = literal_table(spark, enumerate(channels), "term int, channel string")
    exposure = exposure.join(terms, "channel")

    returns = literal_table(
        spark,
        _fit_returns(
            *_compute_moments(materialize(_build_panel(sales, exposure)), len(channels))
        ),
        "term int, return_per_spend double, return_std_error double",
    )
    contributions = (
        exposure.groupBy("day", "channel", "term")
        .agg(F.expr("sum(spent) AS spend"), F.expr("sum(effective) AS effective"))
        .join(returns, "term")
        .join(
            sales.groupBy("day").agg(F.expr("sum(revenue) AS revenue")), "day", "left"
        )
        .selectExpr(
            "*",
            "effective * return_per_spend AS claim",
            "greatest(revenue, 0) AS earned",
        )
    )
    # Cap the total attributed across channels at the day's revenue.
    scale_sql = "least(try_divide(earned, sum(claim) OVER (PARTITION BY day)), 1)"
    return contributions.selectExpr(
        "day AS revenue_date",
        "channel",
        "spend",
        "earned AS day_revenue",
        f"claim * {scale_sql} AS attributed_revenue",
        "return_per_spend",
        "return_std_error",
    )


def _build_panel(sales: DataFrame, exposure: DataFrame) -> DataFrame:
    """Build a long-format panel with a ``value`` per state, day and ``term``, including revenue.

    Spend without a target state is allocated by each state's ``share`` of total revenue.
    """
    states = sales.groupBy("state").agg(
        F.expr("sum(revenue) AS size"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
    states = states.filter("size > 0")
    calendar = (
        states.withColumn(
            "share", col("size") / states.selectExpr("sum(size)").scalar()
        )
        .selectExpr("*", "explode(sequence(0, datediff(last_day, first_day))) AS step")
        .selectExpr("state", "share", "date_add(first_day, step) AS day")
    )
    adstock = exposure.select("state", "day", "term", "effective")
    revenue = calendar.join(sales, ["state", "day"], "left").withColumn(
        "term", lit(REVENUE_TERM)
    )
    targeted = calendar.join(adstock, ["state", "day"])
    untargeted = calendar.join(adstock.filter("state IS NULL").drop("state"), "day")
    parts = {
        "coalesce(revenue, 0)": revenue,
        "effective": targeted,
        "share * effective": untargeted,
    }
    keys = ["state", "share", "day", "term"]
    return sum_by_key(
        (df.selectExpr(*keys, f"{expr} AS value") for expr, df in parts.items()), keys
    )


def _compute_moments(panel: DataFrame, num_terms: int) -> tuple[np.ndarray, int]:
    """Return the weighted cross-products of terms demeaned per cell, and the degrees of freedom.

    For a cell of n days, the cross-product is sum(x * y) - sum(x) * sum(y) / n, so only terms that
    co-occur are multiplied. Noise grows with a state's size, so its days are weighted by the
    inverse of its revenue share.
    """
    cell_keys = ["state", "share", "period"]
    df = panel.selectExpr("*", "struct(trunc(day, 'month'), weekday(day)) AS period")
    num_days = f"sum(if(term = {REVENUE_TERM}, n, 0))"
    values = F.expr("collect_list(struct(term, value)) AS values")
    by_day = df.groupBy(*cell_keys, "day").agg(values, F.expr("1 / share AS weight"))
    sums = df.groupBy(*cell_keys, "term").agg(
        F.expr("sum(value) AS value"), F.expr("count(*) AS n")
    )
    by_cell = sums.groupBy(*cell_keys).agg(
        values, F.expr(f"-1 / share / {num_days} AS weight")
    )
    cross_products = (
        union_by_name([by_day, by_cell])
        .selectExpr("weight", "values", "explode(values) AS one")
        .selectExpr("weight", "one", "explode(values) AS other")
        .groupBy("one.term", "other.term")
        .agg(F.expr("sum(weight * one.value * other.value)"))
    )
    moments = np.zeros((num_terms + 1, num_terms + 1))
    for i, j, value in cross_products.collect():
        moments[i, j] = value
    dof = (
        sums.filter(f"term = {REVENUE_TERM}")
        .selectExpr("coalesce(sum(n - 1), 0)")
        .first()[0]
    )
    return moments, dof


def _fit_returns(
    moments: np.ndarray, dof: int
) -> list[tuple[int, float, float | None]]:
    """Estimate each term's return and standard error by non-negative weighted least squares."""
    num_terms = len(moments) - 1
    gram = moments[:-1, :-1]
    covariance = moments[:-1, -1]

    varying = np.flatnonzero(np.diag(gram) > 1e-6)
    returns = np.zeros(num_terms)
    for term in np.tile(varying, 200):
        step = (covariance[term] - gram[term] @ returns) / gram[term, term]
        returns[term] = max(returns[term] + step, 0)

    rss = max(moments[-1, -1] - 2 * returns @ covariance + returns @ gram @ returns, 0)
    std_errors = np.sqrt(
        np.abs(np.diag(np.linalg.pinv(gram))) * rss / max(dof - num_terms, 1)
    )
    return [
        (term, returns[term], std_errors[term] if term in varying else None)
        for term in range(num_terms)
    ]
