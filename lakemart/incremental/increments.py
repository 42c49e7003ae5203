"""Track which Bronze loads have not yet been merged into a table.

A table's progress is the set of committed load IDs it has merged, per source. Ingestion
timestamps are not used, so every committed load is picked up even if it is backdated. New loads
are discovered from their commit receipts, and only their files are read. A retraction from any of
the table's sources triggers a full rebuild.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from lakemart.catalog import Source
from lakemart.operators.conform import with_expected_columns
from lakemart.sources.deliveries import empty_load
from lakemart.sources.lake import Lake
from lakemart.sources.versions import Version, VersionedTable

type Loads = Mapping[str, set[str]]


@dataclass(frozen=True)
class Increment:
    """The ``merged`` and ``new`` load IDs by source name, relative to the ``stored`` version."""

    lake: Lake
    table: VersionedTable
    stored: Version
    merged: Loads
    new: Loads
    retractions: list[str]

    @classmethod
    def of(cls, lake: Lake, table: VersionedTable, sources: Sequence[Source]) -> Self:
        stored_version = table.latest()
        retractions = sorted(
            load_id
            for source in sources
            for load_id in lake.bronze(source).retractions.load_ids()
        )
        retractions_unchanged = (
            stored_version.progress.get("retractions", []) == retractions
        )
        recorded_ids = (
            stored_version.progress.get("loads", {}) if retractions_unchanged else {}
        )
        merged_ids = {
            source.name: set(recorded_ids.get(source.name, ())) for source in sources
        }
        new_ids = {
            source.name: lake.bronze(source).load_ids() - merged_ids[source.name]
            for source in sources
        }
        return cls(lake, table, stored_version, merged_ids, new_ids, retractions)

    @property
    def follows_retraction(self) -> bool:
        """Whether the stored version may contain rows since retracted from Bronze."""
        return self.stored.progress.get("retractions", []) != self.retractions

    @property
    def is_first(self) -> bool:
        """Whether a full rebuild is needed, due to missing load progress or a retraction."""
        return "loads" not in self.stored.progress or self.follows_retraction

    @property
    def is_due(self) -> bool:
        return self.is_first or any(self.new.values())

    def new_rows(self, source: Source) -> DataFrame:
        return self._rows(source, self.new[source.name])

    def earlier_rows(self, source: Source) -> DataFrame:
        return self._rows(source, self.merged[source.name])

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata to store with the table once this increment is merged."""
        loads = {
            name: sorted(ids | self.new[name]) for name, ids in self.merged.items()
        }
        return {"loads": loads, "retractions": self.retractions}

    def commit(self, changes_df: DataFrame, **extra_progress: str) -> Version:
        """Upsert the changed rows (overwrite on a full rebuild) and record the merged load IDs."""
        write = self.table.replace if self.is_first else self.table.upsert
        return write(changes_df, **self.progress, **extra_progress)

    def _rows(self, source: Source, load_ids: set[str]) -> DataFrame:
        receipts = self.lake.bronze(source).receipts(load_ids).values()
        if not all("files" in receipt for receipt in receipts):
            raise ValueError(
                f"A {source.name} receipt names no files; import the history anew"
            )
        files = [file for receipt in receipts for file in receipt["files"]]
        if not files:
            return empty_load(self.lake.spark, source)
        return with_expected_columns(self.lake.read_bronze(source, files), source)
