"""Tests for the physical plan properties that mart queries need in order to scale."""

import re

import pytest

from lakemart.marts import queries as marts
from lakemart.reports import discover_reports
from tests.comparison import executed_plan


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize("job", discover_reports("marts").values())
def test_marts_avoid_python_udfs_cross_joins_and_large_broadcasts(
    spark, small_data, job
):
    plan = executed_plan(job(spark, small_data))
    assert not re.search("Python|NestedLoop|Cartesian|percentile|collect_", plan)
    # Only the one or two parent buckets containing the median may be broadcast.
    assert all(
        "parent" in join_keys
        for join_keys in re.findall(r"BroadcastHashJoin (.*)", plan)
    )


def test_scans_prune_unused_columns(spark, small_data):
    plan = executed_plan(marts.revenue_by_day(spark, small_data))
    columns = {
        tuple(re.findall(r"(\w+):", scan))
        for scan in re.findall("ReadSchema: (.*)", plan)
    }
    assert columns == {
        ("order_id", "price", "freight_value"),
        (
            "row_id",
            "order_id",
            "order_purchase_timestamp",
            "ingestion_timestamp",
            "source_file",
        ),
    }


def test_partial_deduplication_runs_before_shuffle(spark, small_data):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(marts.dim_date(spark, small_data))
    )


def test_delivery_kpis_reuses_shuffle_exchange(spark, small_data):
    assert "ReusedExchange" in executed_plan(marts.delivery_kpis(spark, small_data))
