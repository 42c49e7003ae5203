"""Discovery of reports: named jobs that take a data directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Report = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "marts",
    "incremental",
    "quality",
    "analytics",
    "sketches",
    "models",
    "streaming",
)


def discover_reports(package: str) -> dict[str, Report]:
    """Return the public ``(spark, data_dir)`` functions in a package's ``queries`` module."""
    module = importlib.import_module(f"lakemart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_all_reports() -> dict[str, Report]:
    return {
        name: report
        for package in PACKAGES
        for name, report in discover_reports(package).items()
    }
