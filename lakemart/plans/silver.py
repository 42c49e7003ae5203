"""Silver layer: one snapshot per source, rebuilt from its full Bronze history."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemart.catalog import SOURCES, SOURCES_BY_NAME, Source
from lakemart.operators.conform import snapshot
from lakemart.session import run_concurrently
from lakemart.sources.appends import counted
from lakemart.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildResult:
    """A snapshot read back from storage, with row counts before and after deduplication."""

    rows: DataFrame
    bronze_rows: int
    silver_rows: int


def rebuild_snapshot(lake: Lake, source: Source) -> RebuildResult:
    """Rebuild a source's snapshot from all its Bronze loads, merging schemas by column name.

    Raises:
        FileNotFoundError: If the Bronze directory is missing or has no data files. The existing
            snapshot is left unchanged.
    """
    return write_snapshot(lake, source, lake.read_bronze(source))


def rebuild_snapshots(
    lake: Lake, sources: Sequence[Source] = SOURCES
) -> dict[str, RebuildResult]:
    """Rebuild snapshots concurrently and return the results keyed by source name."""
    results = run_concurrently(
        lake.spark, lambda source: rebuild_snapshot(lake, source), sources
    )
    return {
        source.name: result for source, result in zip(sources, results, strict=True)
    }


def write_snapshot(lake: Lake, source: Source, history_df: DataFrame) -> RebuildResult:
    """Overwrite a source's snapshot from the given history, preserving the raw string values."""
    observed_df, observation = (
        counted(history_df) if source.snapshot_key else (history_df, None)
    )
    result = lake.silver(source).write(snapshot(observed_df, source))
    # Spark prunes stages with empty input from the plan, which also drops their observation.
    was_observed = observation and result.row_count
    bronze_count = observation.get["rows"] if was_observed else result.row_count
    log.info(
        "Silver %s: kept %d of %d rows", source.name, result.row_count, bronze_count
    )
    return RebuildResult(result.rows, bronze_count, result.row_count)


def write_snapshots(lake: Lake, histories: Mapping[str, DataFrame]) -> None:
    """Overwrite snapshots concurrently from histories keyed by source name."""

    def write(name: str) -> RebuildResult:
        return write_snapshot(lake, SOURCES_BY_NAME[name], histories[name])

    run_concurrently(lake.spark, write, histories)
