"""Snapshot tables that are fully overwritten on each write, and their CSV exports."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakemart.sources.appends import counted
from lakemart.sources.location import Location

# Standard CSV: quotes are escaped by doubling, and a backslash is an ordinary character.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class IncompleteTableError(OSError):
    """A table's directory exists, but the job that wrote it did not finish."""


class StaleTableError(OSError):
    """A table was not refreshed by the most recent publish."""


@dataclass(frozen=True)
class OutputFolder:
    """An output directory that each job either overwrites or marks as stale."""

    folder: Location

    def exists(self) -> bool:
        return self.folder.exists()

    def is_stale(self) -> bool:
        return (self.folder / "_STALE").exists()

    def mark_stale(self, reason: str) -> None:
        """Add a ``_STALE`` marker if the directory exists. The next overwrite clears it."""
        if self.exists() and not self.is_stale():
            (self.folder / "_STALE").create_json(reason)

    def _require_current(self) -> None:
        if self.is_stale():
            raise StaleTableError(
                f"{self.folder} is stale: {(self.folder / '_STALE').read_json()}"
            )


class WriteResult(NamedTuple):
    """A table as read back from storage, and its row count."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class Snapshot(OutputFolder):
    """A Parquet directory that each job overwrites. Reading a partial write raises an error."""

    def write(
        self, rows: DataFrame, partition_column: str | None = None
    ) -> WriteResult:
        observed_df, observation = counted(rows)
        writer = observed_df.write.options(
            partitionOverwriteMode="static", **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.folder.path, mode="overwrite", partitionBy=partition_column)
        return WriteResult(self.read(rows.schema), observation.get["rows"])

    def edition(self) -> str:
        """Return a version identifier built from part file names, which include Spark's job ID."""
        return " ".join(file.name for file in self.folder.glob("part-00000-*"))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        if not (self.folder / "_SUCCESS").exists():
            if self.exists():
                raise IncompleteTableError(f"{self.folder} was not written to the end")
            raise FileNotFoundError(f"No table at {self.folder}")
        self._require_current()
        reader = self.folder.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            self.folder.literal
        )


@dataclass(frozen=True)
class CsvExport(OutputFolder):
    """A UTF-8 CSV export of a table, with a header row, for spreadsheets and BI tools.

    Nulls are written as empty fields and empty strings as ``""``. Sort order is preserved across
    part files, and a small table produces a single file.
    """

    def write(self, rows: DataFrame) -> None:
        rows.write.csv(
            self.folder.path,
            mode="overwrite",
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_DIALECT,
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the export as a DataFrame. Spark's CSV reader treats empty strings as null."""
        self._require_current()
        reader = self.folder.spark.read.schema(schema)
        return reader.csv(
            self.folder.literal, multiLine=True, lineSep="\n", **CSV_DIALECT
        )
