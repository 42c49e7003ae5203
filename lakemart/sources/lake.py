"""Storage layout of the tables in a data lake."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import LINEAGE_COLUMNS, Source
from lakemart.functions.text import quoted
from lakemart.sources.location import Location
from lakemart.sources.retractions import RetractableTable
from lakemart.sources.scratch import scratch_folder
from lakemart.sources.snapshots import CsvExport, Snapshot
from lakemart.sources.versions import VersionedTable


@dataclass(frozen=True)
class Lake:
    """The layers under one root: ``raw`` (Bronze), ``staging`` (Silver), ``curated`` (Gold)."""

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        return cls(Location(spark, root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in shared scratch space."""
        return cls(scratch_folder(spark, "lake"))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def bronze(self, source: Source) -> RetractableTable:
        return RetractableTable(self.root / "raw" / source.folder, "ingestion_date")

    def read_bronze(self, source: Source, files: Collection[str] = ()) -> DataFrame:
        """Read a source's history, or only ``files``, with all columns and lineage columns last."""
        bronze_df = self.bronze(source).read(files=files)
        return bronze_df.selectExpr(
            *(
                quoted(name)
                for name in bronze_df.columns
                if name not in LINEAGE_COLUMNS
            ),
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in LINEAGE_COLUMNS.items()
            ),
        )

    def silver(self, source: Source) -> Snapshot:
        return Snapshot(self.root / "staging" / source.folder)

    def cleaned(self, name: str) -> Snapshot:
        """Return a validated or deduplicated Silver table, stored alongside the base snapshots."""
        return Snapshot(self.root / "staging/ecommerce" / name)

    def merged(self, name: str, key_columns: tuple[str, ...] = ()) -> VersionedTable:
        """Return an incrementally maintained Silver table."""
        return VersionedTable(self.root / "staging/ecommerce" / name, key_columns)

    def gold(self, name: str) -> Snapshot:
        return Snapshot(self.root / "curated/ecommerce" / f"{name}.parquet")

    def gold_csv(self, name: str) -> CsvExport:
        return CsvExport(self.root / "curated/ecommerce" / f"{name}.csv")

    def live(
        self, name: str, key_columns: tuple[str, ...] = (), alive: str = "true"
    ) -> VersionedTable:
        """Return a Gold table maintained by a refresh job or a stream."""
        return VersionedTable(
            self.root / "curated/ecommerce/live" / name, key_columns, alive
        )

    def superseded(self, keep: int = 2) -> list[Location]:
        """List every versioned table's directories unreferenced by its last ``keep`` versions."""
        patterns = (
            "staging/ecommerce/*",
            "curated/ecommerce/live/*",
            "quarantine/*",
            "streams/*/*",
        )
        logs = [
            log for pattern in patterns for log in self.root.glob(f"{pattern}/_log")
        ]
        return [
            folder
            for log in logs
            for folder in VersionedTable(log.parent).superseded(keep)
        ]

    def quarantine(self, name: str) -> Location:
        return self.root / "quarantine" / name

    def audit(self, name: str) -> Snapshot:
        return Snapshot(self.root / "audit" / name)

    @property
    def landing(self) -> Location:
        """The directory where archived CSV records are unpacked into files."""
        return self.root / "landing"

    @property
    def runs(self) -> Location:
        """The directory that stores run plans and progress."""
        return self.root / "runs"

    def stream_state(self, name: str) -> Location:
        return self.root / "streams" / name
