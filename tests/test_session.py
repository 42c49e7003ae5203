"""Tests that temporary config defaults and concurrent jobs leave the caller's session unchanged."""

import time

import pytest

from lakemart.session import default_settings, run_concurrently

UNSET_CONFIG_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
EXPLICIT_CONFIG_KEY = "spark.sql.shuffle.partitions"


def test_defaults_apply_only_to_unset_keys_until_last_context_exits(spark):
    first_context = default_settings(
        spark, {UNSET_CONFIG_KEY: "7", EXPLICIT_CONFIG_KEY: "999"}
    )
    first_context.__enter__()
    with default_settings(spark, {UNSET_CONFIG_KEY: "7"}):
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(UNSET_CONFIG_KEY),
            spark.conf.get(EXPLICIT_CONFIG_KEY),
        ) == ("7", "8")
    assert (
        spark.conf.get(UNSET_CONFIG_KEY, None),
        spark.conf.get(EXPLICIT_CONFIG_KEY),
    ) == (None, "8")


def test_run_concurrently_waits_for_remaining_jobs_before_raising(spark):
    results = []

    def job(seconds):
        time.sleep(seconds)
        results.append(1 / seconds)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 0.25])
    assert results == [4]
