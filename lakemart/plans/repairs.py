"""Repair a lake by retracting duplicate or erroneous loads."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakemart.catalog import SOURCES, Source
from lakemart.marts.registry import MARTS
from lakemart.operators.time_layouts import Layouts
from lakemart.plans import gold, silver
from lakemart.quality.loads import replayed_loads
from lakemart.session import run_concurrently
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.lake import Lake
from lakemart.sources.retractions import LOAD_SCHEMA, join_loads
from lakemart.sources.scratch import ScratchTables

log = logging.getLogger(__name__)


def quarantine_table(lake: Lake, source: Source) -> AppendOnlyTable:
    """Return the quarantine table that stores a source's retracted rows and their lineage."""
    return AppendOnlyTable(lake.quarantine(f"retracted_{source.name}"))


def retract_loads(
    lake: Lake,
    loads_df: DataFrame | None = None,
    export_csv: bool = True,
    time_layouts: Layouts | None = None,
) -> dict[str, int]:
    """Retract loads from Bronze and rebuild Silver and Gold without them.

    ``loads_df`` has ``source_name``, ``ingestion_timestamp`` and ``source_file`` columns; loads not
    in Bronze are ignored. By default, every load that duplicates an earlier one is retracted. Only
    the affected snapshots and, if the lake has Gold tables, their downstream marts are rebuilt.

    The quarantine is written last and marks a retraction as complete. A rerun therefore resumes an
    interrupted repair and is a no-op after a completed one.
    Returns the number of rows quarantined by this call, keyed by source name.
    """
    sources = [source for source in SOURCES if lake.bronze(source).folder.exists()]
    if not sources:
        raise FileNotFoundError(f"No Bronze table in {lake.root}")
    if loads_df is None:
        histories = run_concurrently(lake.spark, lake.read_bronze, sources)
        loads_df = replayed_loads(
            {source.name: df for source, df in zip(sources, histories)}
        )
    with ScratchTables() as scratch:
        staged_loads_df = scratch.store(loads_df)
        run_concurrently(
            lake.spark,
            lambda source: _retract_source_loads(lake, source, staged_loads_df),
            sources,
        )

    affected_sources = [
        source for source in sources if _pending_retraction_ids(lake, source)
    ]
    rebuilt_snapshots = silver.rebuild_snapshots(lake, affected_sources)
    marts = [mart for mart in MARTS if rebuilt_snapshots.keys() & mart.needs]
    if marts and any(lake.gold(mart.name).exists() for mart in MARTS):
        gold.publish_marts(
            lake, gold.read_silver(lake, time_layouts), marts, export_csv
        )
    counts = run_concurrently(
        lake.spark,
        lambda source: _quarantine_retracted_rows(lake, source),
        affected_sources,
    )
    return {
        source.name: count
        for source, count in zip(affected_sources, counts, strict=True)
    }


def _retract_source_loads(lake: Lake, source: Source, loads_df: DataFrame) -> None:
    table = lake.bronze(source)
    source_loads_df = loads_df.filter(col("source_name") == source.name)
    if source_loads_df.isEmpty():
        return
    with ScratchTables() as scratch:
        matched_df = scratch.store(
            join_loads(table.read(LOAD_SCHEMA), source_loads_df, "left_semi").distinct()
        )
        if not matched_df.isEmpty():
            table.retractions.append(matched_df, uuid4().hex)


def _pending_retraction_ids(lake: Lake, source: Source) -> set[str]:
    return (
        lake.bronze(source).retractions.load_ids()
        - quarantine_table(lake, source).load_ids()
    )


def _quarantine_retracted_rows(lake: Lake, source: Source) -> int:
    table = lake.bronze(source)
    quarantine = quarantine_table(lake, source)
    pending_ids = _pending_retraction_ids(lake, source)
    count = sum(
        quarantine.append(table.retracted_by(retraction_id), retraction_id)
        for retraction_id in pending_ids
    )
    log.info("Bronze %s: retracted %d rows", source.name, count)
    return count
