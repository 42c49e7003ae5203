"""Models that predict delivery time and late-delivery probability at purchase time."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.analytics.places import (
    with_distance,
    with_coordinates,
    compute_zip_coordinates,
)
from lakemart.functions.times import SECONDS_PER_DAY, elapsed_seconds
from lakemart.marts.measures import filter_dated_orders, with_delivery_metrics
from lakemart.operators.combine import join_dimension
from lakemart.sources.scratch import materialize

# The exponential of anything larger overflows a double.
MAX_EXPONENT = 709

FEATURES = [
    "log_promised",
    "has_promise",
    "root_distance",
    "has_distance",
    "log_weight",
    "log_sellers",
    "seller_handling",
    "state_transit",
    "state_root_distance",
    "week_transit",
]

# Target encodings shrink towards the global mean, as if each group had this many average orders.
SMOOTHING_PRIOR_ORDERS = {"seller": 1, "state": 10, "week": 50}

# To prevent target leakage, training orders are split into folds and encoded using only the other
# folds. Orders on or after the cutoff form an extra fold, encoded using all training data.
NUM_FOLDS = 5


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients by feature name, scored with a plain SQL expression."""

    intercept: float
    weights: dict[str, float]

    @property
    def score(self) -> str:
        terms = (f" + {weight}D * {name}" for name, weight in self.weights.items())
        return f"({self.intercept}D{''.join(terms)})"


def build_delivery_features(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Build one row per dated order with :data:`FEATURES`, labels and the ``in_past`` flag.

    Features are limited to what is known at purchase time: the delivery estimate, shipment
    details, distance, and target encodings for the slowest seller, state and week of the year.
    Encodings use only orders before the cutoff and always exclude the order being encoded.
    """
    zip_coordinates = materialize(compute_zip_coordinates(geolocation))
    destinations = with_coordinates(customers, "customer", zip_coordinates)
    geocoded_orders = materialize(
        join_dimension(
            _with_log_durations(orders, cutoff), destinations, "customer_id", "left"
        )
    )
    origins = with_coordinates(sellers, "seller", zip_coordinates)
    shipments = materialize(_build_shipments(items, products, origins, geocoded_orders))
    seller_encodings = _target_encode_out_of_fold(shipments, "seller", "handling")
    shipment_features = (
        join_dimension(shipments, seller_encodings, ["seller", "fold"], "left")
        .groupBy("order_id")
        .agg(
            expr("max(coalesce(seller_handling, 0)) AS seller_handling"),
            expr("sqrt(max(distance_km)) AS root_distance"),
            expr("log1p(sum(grams)) AS log_weight"),
            expr("log1p(count(seller)) AS log_sellers"),
        )
    )
    order_features = materialize(
        geocoded_orders.join(shipment_features, "order_id", "left")
    )
    order_features = order_features.withColumnRenamed("customer_state", "state")
    state_encodings = _target_encode_out_of_fold(
        order_features, "state", "transit", "root_distance"
    )
    week_encodings = _target_encode_out_of_fold(order_features, "week", "transit")
    encoded = join_dimension(order_features, state_encodings, ["state", "fold"], "left")
    encoded = join_dimension(encoded, week_encodings, ["week", "fold"], "left")
    flagged = encoded.selectExpr(
        "*",
        "double(log_promised IS NOT NULL) AS has_promise",
        "double(root_distance IS NOT NULL) AS has_distance",
    )
    non_feature_cols = (
        "order_id",
        "in_past",
        "has_estimate",
        "delivery_days",
        "is_late",
    )
    return materialize(
        flagged.selectExpr(*non_feature_cols, *FEATURES).fillna(0.0, FEATURES)
    )


def train_days_model(features: DataFrame) -> LinearModel:
    """Fit a linear regression on log delivery days, which back-transforms to roughly the median.

    Falls back to the promised delivery time if no training order has been delivered.
    """
    training = features.filter("in_past AND delivery_days IS NOT NULL")
    labelled = training.selectExpr(
        *FEATURES, "log1p(greatest(delivery_days, 0)) AS label"
    )
    if labelled.isEmpty():
        return LinearModel(0.0, {"log_promised": 1.0})
    return _fit(LinearRegression(solver="normal", regParam=1e-4), labelled)


def train_late_model(features: DataFrame) -> LinearModel:
    """Fit a logistic regression for lateness, or use the smoothed rate if a class is missing."""
    training = features.filter("in_past AND has_estimate AND is_late IS NOT NULL")
    late_count, on_time_count = training.selectExpr(
        "count_if(is_late)", "count_if(NOT is_late)"
    ).first()
    if not (late_count and on_time_count):
        return LinearModel(math.log((late_count + 1) / (on_time_count + 1)), {})
    labelled = training.selectExpr(*FEATURES, "double(is_late) AS label")
    return _fit(LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-3), labelled)


def predict_delivery_days(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return actual and predicted delivery days for orders on or after the cutoff."""
    return features.filter("NOT in_past").selectExpr(
        "order_id",
        "delivery_days AS actual_days",
        f"greatest(expm1(least({model.score}, {MAX_EXPONENT})), 0) AS predicted_days",
    )


def predict_lateness(features: DataFrame, model: LinearModel) -> DataFrame:
    """Predict late-delivery probability for orders on or after the cutoff that have an estimate."""
    orders_with_estimate = features.filter("NOT in_past AND has_estimate")
    return orders_with_estimate.selectExpr(
        "order_id", f"1 / (1 + exp(-{model.score})) AS late_probability"
    )


def _fit(
    estimator: LinearRegression | LogisticRegression, labelled: DataFrame
) -> LinearModel:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled
    )
    model = estimator.fit(assembled)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(model.intercept, weights)


def _with_log_durations(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return dated orders with log-transformed promised, handling and transit days."""
    intervals = {
        "log_promised": ("order_purchase_timestamp", "order_estimated_delivery_date"),
        "handling": ("order_purchase_timestamp", "order_delivered_carrier_date"),
        "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    return (
        with_delivery_metrics(filter_dated_orders(orders))
        .withColumns(
            {name: elapsed_seconds(*bounds) for name, bounds in intervals.items()}
        )
        .selectExpr(
            "order_id",
            "customer_id",
            "delivery_days",
            "is_late",
            f"order_purchase_date < DATE '{cutoff}' AS in_past",
            f"if(in_past, pmod(hash(order_id), {NUM_FOLDS}), {NUM_FOLDS}) AS fold",
            "order_estimated_delivery_date IS NOT NULL AS has_estimate",
            "weekofyear(order_purchase_date) AS week",
            *(
                f"if({name} >= 0, log1p(double({name}) / {SECONDS_PER_DAY}), NULL) AS {name}"
                for name in intervals
            ),
        )
    )


def _build_shipments(
    items: DataFrame, products: DataFrame, origins: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per order and seller, with shipment weight and distance."""
    product_weights = products.selectExpr(
        "product_id",
        "if(product_weight_g BETWEEN 0 AND 1e9, product_weight_g, NULL) AS grams",
    )
    shipments = (
        join_dimension(items, product_weights, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(expr("sum(grams) AS grams"))
    )
    return with_distance(shipments, origins, orders).selectExpr(
        "order_id",
        "seller_id AS seller",
        "in_past",
        "fold",
        "handling",
        "grams",
        "distance_km",
    )


def _target_encode_out_of_fold(
    df: DataFrame, group_col: str, *target_cols: str
) -> DataFrame:
    """Compute the smoothed out-of-fold deviation from the training mean, per group and fold."""
    training = df.filter("in_past")
    global_means = training.selectExpr(
        *(f"coalesce(avg({name}), 0) AS {name}" for name in target_cols)
    ).first()
    fold_stats = training.groupBy(group_col, expr("fold AS source_fold")).agg(
        *(
            expr(f"sum({name} - {global_means[name]}D) AS {name}_excess")
            for name in target_cols
        ),
        *(expr(f"count({name}) AS {name}_rows") for name in target_cols),
    )
    encoding_exprs = (
        expr(
            f"sum({name}_excess) / (sum({name}_rows) + {SMOOTHING_PRIOR_ORDERS[group_col]}) AS {group_col}_{name}"
        )
        for name in target_cols
    )
    return (
        fold_stats.selectExpr("*", f"explode(sequence(0, {NUM_FOLDS})) AS fold")
        .filter("fold <> source_fold")
        .groupBy(group_col, "fold")
        .agg(*encoding_exprs)
    )
