"""Check distributed operators against single-machine reference implementations on skewed input."""

import math
import random
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakemart.catalog import ITEMS
from lakemart.operators import combine
from lakemart.operators.arrivals import get_earliest_records, get_latest_records
from lakemart.operators.calendar import fill_date_gaps
from lakemart.operators.combine import (
    join_dimension,
    prefilter_by_key,
    spread,
    union_by_name,
)
from lakemart.operators.components import connected_components
from lakemart.operators.conform import typed
from lakemart.operators.inference import with_inferred_types
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.operators.proximity import aggregate_sites_within_radius
from lakemart.operators.quantiles import MEDIAN, quantile_position, values_at_positions
from lakemart.plans.queries import marketing_with_inferred_types
from tests.comparison import assert_same_rows, executed_plan, fetch_sql_rows


def test_arrival_order_is_timestamp_then_source_file_then_row_id(table):
    early = datetime(2022, 1, 1)
    late = datetime(2022, 1, 2)
    df = table(
        "id string, ingestion_timestamp timestamp_ntz, source_file string, row_id bigint",
        [
            ("a", late, "A", 1),
            ("a", early, "b", 2),
            ("a", early, "B", 4),
            ("a", early, "B", 3),
        ]
        + [(None, late, "x", 5), (None, early, "x", 6)],
    ).repartition(3)
    assert {
        row.id: row.row_id for row in get_earliest_records(df, ["id"]).collect()
    } == {"a": 3, None: 6}
    assert {row.id: row.row_id for row in get_latest_records(df, ["id"]).collect()} == {
        "a": 1,
        None: 5,
    }


def test_casting_skips_missing_columns_and_preserves_unknown_columns(table):
    typed_df = typed(table("price string, note string", [(" 1.5", " x ")]), ITEMS)
    assert typed_df.first().asDict() == {"price": 1.5, "note": " x "}


def test_union_aligns_columns_by_name(table):
    df = union_by_name(
        [table("a int, b string", [(1, "x")]), table("c int, a double", [(7, 2.5)])]
    )
    assert_same_rows(df.collect(), [(1.0, "x", None), (2.5, None, 7)])


def test_join_dimension_never_matches_null_keys(table):
    fact_df = table("key string, fact int", [("a", 1), (None, 2), ("b", 3)])
    dimension_df = table("key string, label string", [("a", "found"), (None, "wrong")])
    joined_df = join_dimension(fact_df, dimension_df, "key", "left")
    assert_same_rows(
        joined_df.collect(), [("a", 1, "found"), (None, 2, None), ("b", 3, None)]
    )


def test_join_dimension_triggers_skew_join_when_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    dimension_df = (
        spark.range(180_000).selectExpr("id % 90000 AS key").groupBy("key").count()
    )
    assert "skew=true" not in executed_plan(fact_df.join(dimension_df, "key"))
    assert "skew=true" in executed_plan(join_dimension(fact_df, dimension_df, "key"))


def test_spread_repartitions_after_shuffle_on_same_key(spark):
    grouped_df = spark.range(5000).selectExpr("id % 500 AS key").groupBy("key").count()
    partitions_df = (
        spread(grouped_df, "key").selectExpr("spark_partition_id()", "count").distinct()
    )
    assert len(partitions_df.collect()) >= 7


@pytest.mark.parametrize(("words", "most"), [(combine.FILTER_WORDS, 1010), (4, 50_001)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(combine, "FILTER_WORDS", words)
    df = spark.range(-1, 50_000).selectExpr("string(nullif(id, -1)) AS key")
    keys_df = df.filter("key IS NULL OR int(key) < 1000")
    actual = prefilter_by_key(df, keys_df, col("key")).collect()
    assert set(keys_df.collect()) <= set(actual) and len(actual) <= most


@pytest.mark.parametrize("bucket_widths", [[0.01], [5], [10**6], [25, 0.7, 0.01]])
def test_quantiles_are_exact_for_any_bucket_widths(table, bucket_widths):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([7.0, rng.gauss(0, 30)]) for _ in range(2000)],
        "pair": [-1.0, 1000.0],
        "single": [-0.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    df = table(
        "key string, value double", [(key, x) for key in groups for x in groups[key]]
    )
    positions = {"low": "0", "median": MEDIAN, "p90": quantile_position(0.9)}
    result_df = values_at_positions(
        df.groupBy("key", "value").count(), ["key"], "value", positions, bucket_widths
    )
    expected = [
        (key, len(x), *np.quantile(x, [0, 0.5, 0.9]).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_running_totals_and_lag_values_span_range_partitions(table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(keys), step, rng.randrange(-5, 9)) for step in range(900)]
    totals = defaultdict(int)
    previous = {}
    expected = []
    for key, step, amount in rows:
        totals[key] += amount
        expected.append((key, step, amount, previous.get(key), totals[key]))
        previous[key] = amount

    partitioned = RangePartitionedRows.of(
        table("key string, step int, amount int", rows), ["key"], ["step"]
    )
    result = partitioned.with_previous("before", "amount").with_running_totals(
        {"total": "amount"}
    )
    assert_same_rows(result.rows().collect(), expected)
    assert (
        partitioned.sliced.filter("key = 'hot'").select("_slice").distinct().count() > 3
    )


def test_date_gaps_are_filled_with_zero(table):
    df = table("day date, amount int", [(date(2020, 3, 1), 5), (date(2020, 2, 27), 2)])
    assert [row.amount for row in sorted(fill_date_gaps(df, "day").collect())] == [
        2,
        0,
        0,
        5,
    ]


def test_connected_components_handles_chains_stars_and_cycles(table):
    nodes = random.Random(4).sample(range(10_000), 900)
    chain = nodes[:400]
    star = nodes[400:890]
    ring = nodes[890:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
    ]
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(
        connected_components(table("a int, b int", edges)).collect(), expected
    )


def test_radius_aggregation_matches_brute_force(table):
    rng = random.Random(5)

    def sample_points(count):
        clustered = [(rng.gauss(-23, 0.3), rng.gauss(-46, 0.3)) for _ in range(count)]
        scattered = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 10)
        ]
        return (
            clustered
            + scattered
            + [(90.0, 5.0), (0.0, 0.0), (-23.0, -46.0), (-23.0, -46.0)]
        )

    def haversine_km(point_a, point_b):
        (lat_a, lng_a), (lat_b, lng_b) = np.radians([point_a, point_b])
        lng_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
        )

    origins = [*sample_points(150), (10.0, 179.9), (89.9, -170.0)]
    sites = [
        (*point, rng.randrange(1, 4)) for point in [*sample_points(600), (10.0, -179.9)]
    ]
    expected = []
    for i, origin in enumerate(origins):
        distances = [(haversine_km(origin, site[:2]), site[2]) for site in sites]
        expected.append(
            (i, sum(weight for km, weight in distances if km <= 50), min(distances)[0])
        )

    result_df = aggregate_sites_within_radius(
        table(
            "id int, lat double, lng double",
            [(n, *origin) for n, origin in enumerate(origins)],
        ),
        table("lat double, lng double, weight bigint", sites),
        "id",
        km=50,
    )
    assert_same_rows(result_df.collect(), expected)


def test_inference_picks_narrowest_lossless_type(table):
    expected_types = {
        (" 12", None): "bigint",
        ("0", "-9007199254740993"): "bigint",
        ("1", "2.5"): "double",
        ("0.0", "9383.369999999999"): "double",
        ("True", "false"): "boolean",
        ("True", "1"): "string",
        ("9" * 23, "1"): "string",
        ("9007199254740993", "0.5"): "string",
        ("0.12345678901234567890123", "1"): "string",
        ("007", "7"): "string",
        ("1e999", "1"): "string",
        ("1e-999", "1"): "string",
        ("1", "1d"): "string",
        (None, None): "string",
    }
    schema = ", ".join(f"c{i} string" for i in range(len(expected_types) + 1))
    inferred_df = with_inferred_types(
        table(schema, zip(("1", "2"), *expected_types)), skip=["c0"]
    )
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        *expected_types.values(),
    ]


def test_inferred_marketing_columns_keep_their_values(spark, small_data):
    inferred_df = marketing_with_inferred_types(spark, small_data).select(
        "channel", "impressions"
    )
    reference_sql = "SELECT channel, CAST(impressions AS BIGINT) FROM bronze_marketing"
    assert_same_rows(inferred_df.collect(), fetch_sql_rows(reference_sql, small_data))
