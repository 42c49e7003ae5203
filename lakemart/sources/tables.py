"""Read-only access to Bronze history, for jobs that take a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import Source
from lakemart.operators import conform
from lakemart.sources.lake import Lake
from lakemart.sources.location import Location
from lakemart.sources.records import read_records


class BronzeTables:
    """A reader for Bronze tables, either raw or transformed by :mod:`~lakemart.operators.conform`.

    ``folder`` is either the root of a lake or an export with one ``bronze_<source>.parquet`` per
    source. It may also hold ``csv_records.parquet``, the archived records of files not yet loaded.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Location(spark, str(folder))
        self._lake = Lake(self._folder) if (self._folder / "raw").exists() else None

    def history(self, source: Source) -> DataFrame:
        """Read the table as stored, with all of its columns."""
        if self._lake:
            return self._lake.read_bronze(source)
        return self._folder.spark.read.option("mergeSchema", True).parquet(
            self._export(source)
        )

    def whole(self, source: Source) -> DataFrame:
        """Read expected and schema-drift columns, for jobs that store or compare entire rows."""
        return conform.with_expected_columns(self.history(source), source)

    def raw(self, source: Source) -> DataFrame:
        """Read the expected columns as raw strings. Missing columns are null."""
        if self._lake:
            return self._lake.bronze(source).read(source.bronze_schema)
        return self._folder.spark.read.schema(source.bronze_schema).parquet(
            self._export(source)
        )

    def typed(self, source: Source) -> DataFrame:
        return conform.typed(self.raw(source), source)

    def conformed(self, source: Source) -> DataFrame:
        return conform.conformed(self.raw(source), source)

    def keyed(self, source: Source) -> DataFrame:
        return conform.keyed(self.raw(source), source)

    def csv_records(self) -> DataFrame:
        return read_records(self._folder / "csv_records.parquet")

    def _export(self, source: Source) -> str:
        return (self._folder / f"bronze_{source.name}.parquet").literal


def read_keyed_tables(
    spark: SparkSession, folder: str, *sources: Source
) -> list[DataFrame]:
    """Read each source's table from ``folder`` using :meth:`BronzeTables.keyed`."""
    return list(map(BronzeTables(spark, folder).keyed, sources))
