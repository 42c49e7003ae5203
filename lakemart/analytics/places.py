"""Geospatial analytics: zip prefix locations and delivery metrics by distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.functions.geo import haversine_km
from lakemart.functions.times import weighted_mean_days
from lakemart.marts.measures import delivered
from lakemart.operators.combine import join_dimension
from lakemart.operators.proximity import aggregate_sites_within_radius
from lakemart.operators.quantiles import MEDIAN, values_at_positions
from lakemart.sources.scratch import materialize

# Coordinates are first ranked in buckets of about 100 m, at most 360,000 buckets per prefix.
COORDINATE_BUCKET_DEGREES = (0.001,)


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the number of ``points`` and the median ``lat`` and ``lng`` per ``zip_prefix``.

    Medians, unlike means, are robust to the swapped and zeroed coordinates in the source data.
    """
    counts = _value_counts(geolocation, "geolocation_lat", "geolocation_lng")
    medians = values_at_positions(
        counts,
        ["zip_prefix", "field"],
        "value",
        {"middle": MEDIAN},
        COORDINATE_BUCKET_DEGREES,
    )
    return medians.groupBy("zip_prefix").agg(
        expr("max(n) AS points"),
        expr("max(middle) FILTER (WHERE field = 0) AS lat"),
        expr("max(middle) FILTER (WHERE field = 1) AS lng"),
    )


def compute_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Extend :func:`compute_zip_coordinates` with each prefix's most frequent city and state."""
    counts = _value_counts(geolocation, "geolocation_city", "geolocation_state")
    modes = counts.groupBy("zip_prefix").agg(
        expr("min_by(value, struct(-count, value)) FILTER (WHERE field = 0) AS city"),
        expr("min_by(value, struct(-count, value)) FILTER (WHERE field = 1) AS state"),
    )
    return compute_zip_coordinates(geolocation).join(modes, "zip_prefix", "left")


def with_coordinates(
    parties: DataFrame, role: str, coordinates: DataFrame
) -> DataFrame:
    """Return id, state, ``<role>_lat`` and ``<role>_lng`` for the customer or seller ``role``."""
    addresses = parties.selectExpr(
        f"{role}_id", f"{role}_state", f"{role}_zip_code_prefix AS zip_prefix"
    )
    return join_dimension(addresses, coordinates, "zip_prefix", "left").selectExpr(
        f"{role}_id", f"{role}_state", f"lat AS {role}_lat", f"lng AS {role}_lng"
    )


def with_distance(
    shipments: DataFrame, origins: DataFrame, geocoded_orders: DataFrame
) -> DataFrame:
    """Join shipments (one row per order and seller) to both endpoints and add ``distance_km``."""
    distance = haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    with_origins = join_dimension(shipments, origins, "seller_id", "left")
    return join_dimension(with_origins, geocoded_orders, "order_id").withColumn(
        "distance_km", distance
    )


def delivery_by_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate freight, delivery days and late rate of delivered items by distance band."""
    coordinates = materialize(compute_zip_coordinates(geolocation))
    destinations = with_coordinates(customers, "customer", coordinates)
    geocoded_orders = join_dimension(
        delivered(orders), destinations, "customer_id", "left"
    )
    shipments = items.groupBy("order_id", "seller_id").agg(
        expr("count(*) AS units"),
        expr("count(freight_value) AS charged"),
        expr("sum(freight_value) AS freight"),
    )
    return (
        with_distance(
            shipments, with_coordinates(sellers, "seller", coordinates), geocoded_orders
        )
        .groupBy(expr(f"int(floor(distance_km / {band_km})) * {band_km} AS band_km"))
        .agg(
            expr("sum(units) AS units"),
            expr("sum(distance_km * units) / sum(units) AS avg_distance_km"),
            expr("try_divide(sum(freight), sum(charged)) AS avg_freight"),
            weighted_mean_days("delivery_seconds", weight="units").alias(
                "avg_delivery_days"
            ),
            expr("sum(if(is_late, units, 0)) / sum(units) AS late_rate"),
        )
    )


def count_sellers_within_radius(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: float = 50,
) -> DataFrame:
    """Count sellers within ``radius_km`` of each geocoded customer prefix, with the nearest's distance."""
    coordinates = materialize(compute_zip_coordinates(geolocation))

    def count_by_prefix(parties: DataFrame, role: str) -> DataFrame:
        grouped = parties.groupBy(expr(f"{role}_zip_code_prefix AS zip_prefix"))
        return grouped.agg(expr("count(*) AS weight")).join(coordinates, "zip_prefix")

    customer_zips = count_by_prefix(customers, "customer")
    coverage = aggregate_sites_within_radius(
        customer_zips, count_by_prefix(sellers, "seller"), "zip_prefix", radius_km
    )
    return customer_zips.join(coverage, "zip_prefix", "left").selectExpr(
        "zip_prefix",
        "weight AS customers",
        "coalesce(weight_in_reach, 0) AS sellers_in_reach",
        "nearest_km AS nearest_seller_km",
    )


def _value_counts(geolocation: DataFrame, *columns: str) -> DataFrame:
    """Count each non-null value per zip prefix and column index, skipping invalid coordinates."""
    is_valid = """geolocation_zip_code_prefix IS NOT NULL
        AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"""
    # Avoid a filter here: predicate pushdown would cause the type casts to be evaluated twice.
    fields = f"posexplode(if({is_valid}, array({', '.join(columns)}), NULL)) AS (field, value)"
    points = geolocation.selectExpr("geolocation_zip_code_prefix AS zip_prefix", fields)
    return (
        points.filter("value IS NOT NULL")
        .groupBy("zip_prefix", "field", "value")
        .count()
    )
