"""Tests for model accuracy on held-out data, data leakage, and edge-case handling."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from lakemart.analytics.sales import aggregate_daily_state_revenue
from lakemart.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    MARKETING,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from lakemart.models import attribution, delivery, forecast, queries, recommendations
from lakemart.models.queries import CUTOFF
from lakemart.operators.conform import keyed
from lakemart.sources.tables import BronzeTables, read_keyed_tables
from tests.comparison import assert_same_rows


def area_under_curve(scores, labels):
    """Compute ROC AUC over the keys present in both the score and label dictionaries."""
    pairs = pd.DataFrame(
        [(scores[key], labels[key]) for key in scores.keys() & labels.keys()]
    )
    positives = pairs[1].sum()
    negatives = (~pairs[1]).sum()
    return (
        (pairs[0].rank()[pairs[1]].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_delivery_features_do_not_leak_post_purchase_data(spark, odd_data):
    sources = (ORDERS, CUSTOMERS, ITEMS, SELLERS, PRODUCTS, GEOLOCATION)
    orders_df, *other_dfs = read_keyed_tables(spark, odd_data, *sources)
    outcome_columns = [
        "order_status",
        "order_approved_at",
        *(c for c in ORDERS.columns if "delivered" in c),
    ]
    masked_df = orders_df.withColumns(
        {
            name: expr(f"if(order_purchase_timestamp < '{CUTOFF}', {name}, NULL)")
            for name in outcome_columns
        }
    )
    features, masked_features = (
        delivery.build_delivery_features(df, *other_dfs, CUTOFF)
        for df in (orders_df, masked_df)
    )
    columns = ["order_id", *delivery.FEATURES]
    assert_same_rows(
        features.select(columns).collect(), masked_features.select(columns).collect()
    )

    holdout_df = orders_df.where(f"order_purchase_timestamp >= '{CUTOFF}'")
    days = delivery.predict_delivery_days(
        features, delivery.train_days_model(features)
    ).collect()
    assert len(days) == holdout_df.count() and all(
        0 <= r.predicted_days < math.inf for r in days
    )
    risks = delivery.predict_lateness(
        features, delivery.train_late_model(features)
    ).collect()
    assert (
        len(risks)
        == holdout_df.where("order_estimated_delivery_date IS NOT NULL").count()
    )
    assert all(0 <= row.late_probability <= 1 for row in risks)


def test_long_delivery_predictions_are_not_truncated_and_stay_finite(table):
    rows = [("slow", False, None, math.log1p(900)), ("absurd", False, None, 1e9)]
    features = table(
        "order_id string, in_past boolean, delivery_days double, x double", rows
    )
    model = delivery.LinearModel(0.0, {"x": 1.0})
    slow, extreme = delivery.predict_delivery_days(features, model).collect()
    assert slow.predicted_days == pytest.approx(900) and math.isfinite(
        extreme.predicted_days
    )


def test_late_delivery_model_falls_back_without_training_data(spark, odd_data):
    risks = queries.late_delivery_model(
        spark, odd_data, cutoff=date(2000, 1, 1)
    ).collect()
    assert {row.late_probability for row in risks} == {0.5}


def test_forecast_is_close_to_actual_daily_totals(spark, large_data):
    forecast_pdf = queries.revenue_forecast_by_state(spark, large_data).toPandas()
    daily_pdf = forecast_pdf.groupby("forecast_date")[
        ["actual_revenue", "forecast_revenue"]
    ].sum()
    assert len(forecast_pdf) == 28 * forecast_pdf.customer_state.nunique()
    errors = (daily_pdf.actual_revenue - daily_pdf.forecast_revenue).abs()
    assert errors.sum() < 0.2 * daily_pdf.actual_revenue.sum()


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(table):
    def compute_revenue(offset):
        return (1000.0 + offset) * (2 if offset % 7 == 3 else 1)

    rows = [
        ("AA", CUTOFF + timedelta(offset), compute_revenue(offset))
        for offset in range(-300, 0)
    ]
    rows += [("AA", CUTOFF, 1e9), ("new", CUTOFF, 5.0), ("gone", date(1700, 1, 1), 9.0)]
    daily_df = table("customer_state string, day date, revenue double", rows)
    forecasts = sorted(forecast.forecast_revenue(daily_df, CUTOFF).collect())
    assert [row.customer_state for row in forecasts] == ["AA"] * 28 + ["gone"] * 28
    assert [row.actual_revenue for row in forecasts[:2]] == [1e9, 0]
    expected = [*map(compute_revenue, range(28)), *[0] * 28]
    assert [row.forecast_revenue for row in forecasts] == pytest.approx(
        expected, rel=0.01
    )


def test_forecast_uses_older_history_and_is_robust_to_outliers(table):
    def forecast_first_day(overrides):
        history = {t: 1000.0 + 100 * math.sin(t**2) for t in range(-700, 0)} | overrides
        rows = [
            ("AA", CUTOFF + timedelta(t), revenue) for t, revenue in history.items()
        ]
        daily_df = table("customer_state string, day date, revenue double", rows)
        return min(
            forecast.forecast_revenue(daily_df, CUTOFF).collect()
        ).forecast_revenue

    baseline = forecast_first_day({})
    assert forecast_first_day({-7: 1e9}) == pytest.approx(baseline, rel=0.02)
    assert forecast_first_day(dict.fromkeys(range(-700, -300), 900.0)) > baseline + 1


def test_recommendations_match_brute_force_scoring(table, monkeypatch):
    monkeypatch.setattr(recommendations, "STRETCH", 7)
    rng = random.Random(9)
    categories = {
        f"p{number}": rng.choice(["a", "b", "all", None]) for number in range(40)
    }
    sizes = [40, 37, 25, *(rng.randrange(1, 6) for _ in range(50))]
    history = {
        f"u{n}": rng.sample(list(categories), size) for n, size in enumerate(sizes)
    }
    rows = [
        (user, product, categories[product])
        for user in history
        for product in history[user]
    ]
    buyer_counts = Counter(row[1] for row in rows)
    volume = Counter(row[2] for row in rows)

    def get_sort_key(user, product):
        category = categories[product]
        category_count = (
            sum(categories[p] == category for p in history[user]) if category else 0
        )
        affinity = category_count / volume[
            category
        ] + recommendations.PRIOR_PURCHASES / len(rows)
        return -affinity * buyer_counts[product], product

    expected = []
    for user, products in history.items():
        ranked = sorted(get_sort_key(user, p) for p in categories if p not in products)
        expected += [
            (user, rank, product) for rank, (_, product) in enumerate(ranked[:10], 1)
        ]
    purchases_df = table(
        "customer_unique_id string, product_id string, category string", rows
    )
    assert_same_rows(
        recommendations.recommend_products(purchases_df).collect(), expected
    )


@pytest.mark.parametrize(
    "returns",
    [{"search": 4.0, "radio": 0.0}, {f"channel {n}": 2.0 * (n % 5) for n in range(14)}],
)
def test_attribution_recovers_known_returns_from_synthetic_data(table, returns):
    rng = random.Random(10)
    days = [CUTOFF + timedelta(offset) for offset in range(300)]
    revenue = {
        (state, day): baseline * (1 + offset / 300 + (day.weekday() == 0))
        + rng.gauss(0, 20)
        for state, baseline in {"AA": 3000, "BB": 1000}.items()
        for offset, day in enumerate(days)
    }
    spend = [
        (channel, state, day, rng.uniform(100, 300))
        for channel in returns
        for state, day in rng.sample(sorted(revenue), 150)
    ]
    for channel, state, day, amount in spend:
        for lag, weight in enumerate(attribution.ADSTOCK_WEIGHTS):
            if (state, day + timedelta(lag)) in revenue:
                revenue[state, day + timedelta(lag)] += (
                    returns[channel] * amount * weight
                )

    actual = attribution.attribute_revenue(
        table("channel string, state string, day date, spend double", spend),
        table(
            "customer_state string, day date, revenue double",
            [(*k, v) for k, v in revenue.items()],
        ),
    ).collect()
    assert {row.channel: row.return_per_spend for row in actual} == pytest.approx(
        returns, abs=0.3
    )
    assert sum(row.spend for row in actual) == pytest.approx(
        sum(record[-1] for record in spend)
    )
    assert all(0 <= row.attributed_revenue <= row.day_revenue for row in actual)


def test_attribution_finds_significant_returns_only_for_trial_channels(
    spark, large_data
):
    tables = BronzeTables(spark, large_data)

    def read_with_trials(source):
        trials_df = spark.read.parquet(f"{large_data}/promo_{source.name}.parquet")
        return keyed(tables.history(source).unionByName(trials_df), source)

    revenue_df = aggregate_daily_state_revenue(
        read_with_trials(ITEMS), read_with_trials(ORDERS), tables.keyed(CUSTOMERS)
    )
    spend_df = attribution.aggregate_campaign_spend(read_with_trials(MARKETING))
    result_df = attribution.attribute_revenue(spend_df, revenue_df)
    significant_df = (
        result_df.where("return_per_spend > 4 * return_std_error")
        .select("channel")
        .distinct()
    )
    assert significant_df.count() >= 10
    assert significant_df.join(
        attribution.aggregate_campaign_spend(tables.raw(MARKETING)), "channel"
    ).isEmpty()
