"""Top-down forecasting of daily revenue per state.

Daily sales in most states are too sparse to estimate a trend or weekly seasonality. Both are
fitted to total revenue over all days before the cutoff, and the forecast is then allocated to
states by their recent revenue share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

# Half-life of the recency weights used to fit the trend and seasonality.
TREND_HALF_LIFE_DAYS = 90

# A day whose residual is this many times the median, such as a sales event, gets half the weight.
OUTLIER_THRESHOLD = 3
IRLS_ITERATIONS = 25

# A slope fitted to a few weeks is mostly noise. This ridge penalty equals about two months of data.
SLOPE_PENALTY = 60**3 / 12

# Half-life of the recency weights used to compute each state's revenue share.
SHARE_HALF_LIFE_DAYS = 90


def forecast_revenue(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and forecast daily revenue from the cutoff, for each state seen before it.

    Args:
        daily_revenue: ``revenue`` per ``customer_state`` and ``day``. Scanned multiple times.
    """
    series = daily_revenue.filter("customer_state IS NOT NULL").selectExpr(
        "*", f"datediff(day, DATE '{cutoff}') AS step"
    )
    history = series.filter("step < 0")
    state_weights = history.groupBy("customer_state").agg(
        expr(
            f"greatest(sum(revenue * pow(2, step / {SHARE_HALF_LIFE_DAYS})), 0) AS weight"
        )
    )
    forecast_totals = lit(_forecast_total(history, horizon_days).tolist())
    return (
        state_weights.withColumn(
            "all_weights", state_weights.selectExpr("sum(weight)").scalar()
        )
        .select("*", posexplode(forecast_totals).alias("step", "total"))
        .join(series, ["customer_state", "step"], "left")
        .selectExpr(
            "customer_state",
            f"date_add(DATE '{cutoff}', step) AS forecast_date",
            "coalesce(revenue, 0) AS actual_revenue",
            "greatest(try_divide(weight, all_weights) * total, 0) AS forecast_revenue",
        )
    )


def _forecast_total(history: DataFrame, horizon_days: int) -> np.ndarray:
    """Forecast total revenue using a linear trend with multiplicative weekly seasonality.

    Fitted on the driver by iteratively reweighted least squares (IRLS). Spark aggregates across
    states first, so only one value per calendar day is collected.
    """
    daily_totals = dict(
        history.groupBy("step").agg(expr("double(coalesce(sum(revenue), 0))")).collect()
    )
    if not any(daily_totals.values()):
        return np.zeros(horizon_days)
    steps = np.arange(min(daily_totals), 0)
    revenue = np.array([daily_totals.get(step, 0.0) for step in steps])
    recency_weights = np.maximum(2.0 ** (steps / TREND_HALF_LIFE_DAYS), 1e-12)
    weekdays, seasonality, weights = steps % 7, np.ones(7), recency_weights
    for _ in range(IRLS_ITERATIONS):
        design = np.column_stack((seasonality[weekdays], seasonality[weekdays] * steps))
        gram = design.T @ (weights[:, None] * design) + np.diag([1e-12, SLOPE_PENALTY])
        level, slope = np.linalg.solve(gram, design.T @ (weights * revenue))
        trend = level + slope * steps
        observed, expected = (
            np.bincount(weekdays, weights * trend * y, 7) for y in (revenue, trend)
        )
        seasonality = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
        abs_residuals = np.abs(revenue - trend * seasonality[weekdays])
        sales_day_weights = recency_weights * (revenue != 0)
        median_residual = (
            np.quantile(
                abs_residuals, 0.5, weights=sales_day_weights, method="inverted_cdf"
            )
            + 1e-9
        )
        weights = recency_weights / (
            1 + (abs_residuals / (OUTLIER_THRESHOLD * median_residual)) ** 2
        )
    future_steps = np.arange(horizon_days)
    return (level + slope * future_steps) * seasonality[future_steps % 7]
