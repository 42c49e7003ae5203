"""Bronze layer: all raw records as strings, with lineage, in append-only date partitions."""

import logging
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, SOURCES, Source
from lakemart.operators.combine import union_by_name
from lakemart.session import run_concurrently
from lakemart.sources.deliveries import CsvFile, delivery_id, read_files, require_files
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.location import Location
from lakemart.sources.tables import BronzeTables
from lakemart.sources.typed_loads import read_typed_loads

log = logging.getLogger(__name__)


class IngestAction(StrEnum):
    """Action taken for a delivered file during incremental ingestion."""

    IN_BRONZE = "in_bronze"
    REPEAT = "repeat"
    LOADED = "loaded"


def ingest(
    lake: Lake, files: Sequence[CsvFile], sources: Sequence[Source] = SOURCES
) -> dict[str, int]:
    """Append the given sources' files to Bronze and return the row count per source.

    All files are validated before the first write. Rows are not deduplicated, so a file received
    twice is loaded twice. Retries are idempotent: a file resubmitted with the same name and
    timestamp is skipped, regardless of the other files in the batch. A source with no files gets
    an empty table.
    """
    files_by_source = {
        source.name: [file for file in files if file.source == source.name]
        for source in sources
    }
    load_state = {
        source.name: _find_pending_files(lake, source, files_by_source[source.name])
        for source in sources
    }
    require_files(
        lake.spark, (file for pending, _ in load_state.values() for file in pending)
    )

    def ingest_source(source: Source) -> int:
        table, (pending, existing_count) = lake.bronze(source), load_state[source.name]
        if files_by_source[source.name] and not pending:
            table.finish_moves()
            return existing_count
        df = read_files(
            lake.spark, source, pending, _stored_columns(lake, source, pending)
        )
        labels = sorted(set(map(_file_label, pending)))
        appended_count = table.append(df, delivery_id(pending), delivered=labels)
        log.info("Bronze %s: appended %d rows", source.name, appended_count)
        return existing_count + appended_count

    return dict(
        zip(
            files_by_source,
            run_concurrently(lake.spark, ingest_source, sources),
            strict=True,
        )
    )


def ingest_new_files(
    lake: Lake, files: Sequence[CsvFile]
) -> dict[CsvFile, IngestAction]:
    """Ingest only the earliest delivery of each file name not already in its Bronze table.

    Loaded files are identified from Bronze lineage, so there is no separate state to keep in sync.
    """
    ingested_files = _get_ingested_file_names(lake, files)
    first_seen = {}
    for file in sorted(files, key=lambda file: file.received_at):
        first_seen.setdefault((file.source, file.name), file.received_at)

    def classify_file(file: CsvFile) -> IngestAction:
        if (file.source, file.name) in ingested_files:
            return IngestAction.IN_BRONZE
        is_first = file.received_at == first_seen[file.source, file.name]
        return IngestAction.LOADED if is_first else IngestAction.REPEAT

    actions = {file: classify_file(file) for file in files}
    new_files = [file for file in files if actions[file] is IngestAction.LOADED]
    ingest(lake, new_files, _get_sources(new_files))
    return actions


def import_history(
    lake: Lake, tables: BronzeTables, sources: Sequence[Source] = SOURCES
) -> dict[str, int]:
    """Idempotently import existing Bronze tables into the lake, preserving their lineage."""

    def import_source(source: Source) -> tuple[str, int]:
        return source.name, append_loads(
            lake, source, tables.history(source), "history"
        )

    return dict(run_concurrently(lake.spark, import_source, sources))


def import_typed_lake(
    lake: Lake, other_root: Location, sources: Sequence[Source] = SOURCES
) -> dict[str, int]:
    """Idempotently import a Bronze layer whose files have inferred types and no row positions."""

    def import_source(source: Source) -> tuple[str, int]:
        df = read_typed_loads(Lake(other_root).bronze(source).folder)
        return source.name, append_loads(lake, source, df, "history")

    return dict(run_concurrently(lake.spark, import_source, sources))


def append_loads(lake: Lake, source: Source, df: DataFrame, load_id: str) -> int:
    """Append rows that already have lineage columns and may span multiple ingestion dates.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    return lake.bronze(source).append(df.hint("rebalance", "ingestion_date"), load_id)


def preview(history_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first N rows, numbered in arrival order. Each task retains only its top N."""
    sort_columns = [
        name for name in ARRIVAL_ORDER_COLUMNS if name in history_df.columns
    ]
    position_expr = (
        f"row_number() OVER (ORDER BY {', '.join(sort_columns)}) AS position"
    )
    return (
        history_df.orderBy(*sort_columns).limit(num_rows).selectExpr(position_expr, "*")
    )


def _file_label(file: CsvFile) -> str:
    return f"{file.received_at.isoformat()} {file.name}"


def _find_pending_files(
    lake: Lake, source: Source, files: Sequence[CsvFile]
) -> tuple[list[CsvFile], int]:
    """Return the uncommitted files and the total row count of the loads containing the rest."""
    table = lake.bronze(source)
    labels = set(map(_file_label, files))
    receipts = table.receipts(table.load_ids()).values()
    matching_receipts = [
        receipt
        for receipt in receipts
        if not labels.isdisjoint(receipt.get("delivered", ()))
    ]
    committed_labels = {
        label for receipt in matching_receipts for label in receipt["delivered"]
    }
    pending = [file for file in files if _file_label(file) not in committed_labels]
    return pending, sum(receipt["rows"] for receipt in matching_receipts)


def _get_sources(files: Sequence[CsvFile]) -> list[Source]:
    names = {file.source for file in files}
    return [source for source in SOURCES if source.name in names]


def _get_ingested_file_names(
    lake: Lake, files: Sequence[CsvFile]
) -> set[tuple[str, str]]:
    """Return the delivered (source, file name) pairs that already have rows in Bronze."""

    def read_file_names(source: Source) -> DataFrame:
        # The range filter lets the scan skip old loads using Parquet min/max statistics.
        names = [file.name for file in files if file.source == source.name]
        bronze_df = lake.bronze(source).read(source.bronze_schema)
        candidates_df = bronze_df.filter(
            col("source_file").between(min(names), max(names))
        )
        return candidates_df.selectExpr(
            f"'{source.name}' AS source", "source_file AS name"
        )

    existing_sources = [
        source for source in _get_sources(files) if lake.bronze(source).folder.exists()
    ]
    if not existing_sources:
        return set()
    file_keys = {(file.source, file.name) for file in files}
    delivered_df = literal_table(lake.spark, file_keys, "source string, name string")
    return set(
        map(
            tuple,
            union_by_name(map(read_file_names, existing_sources))
            .intersect(delivered_df)
            .collect(),
        )
    )


def _stored_columns(lake: Lake, source: Source, files: Sequence[CsvFile]) -> list[str]:
    """Return the table's columns if the files may have schema drift, otherwise an empty list.

    Reading the columns requires a Parquet footer scan, so it is skipped when possible.
    """
    expected_columns = set() if source.open_schema else set(source.columns)
    if all(expected_columns.issuperset(file.header) for file in files):
        return []
    try:
        return lake.bronze(source).read().columns
    except FileNotFoundError:
        return []
