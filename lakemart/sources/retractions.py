"""Retract (soft-delete) loads from an append-only table without modifying its data files."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemart.catalog import LINEAGE_COLUMNS
from lakemart.operators.arrivals import ARRIVAL_DAY, filter_by_arrival_days
from lakemart.sources.appends import AppendOnlyTable

# Lineage columns that identify a delivered file.
LOAD_KEY = ("ingestion_timestamp", "source_file")
LOAD_SCHEMA = ", ".join(f"{name} {LINEAGE_COLUMNS[name]}" for name in LOAD_KEY)


@dataclass(frozen=True)
class RetractableTable(AppendOnlyTable):
    """An append-only table with lineage columns and a log of retracted loads.

    A retraction is one small commit regardless of load size, and cannot lose rows of other loads.
    Tools that read the directory directly must exclude the loads listed in ``_retractions/loads``.
    """

    @property
    def retractions(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "_retractions/loads")

    def read(self, schema: str | None = None, files: Collection[str] = ()) -> DataFrame:
        """Read the non-retracted rows. If given, ``schema`` must include ``LOAD_KEY``."""
        return self.without_retracted(super().read(schema, files))

    def without_retracted(self, df: DataFrame) -> DataFrame:
        """Exclude the loads retracted so far from a batch or streaming read of this table."""
        if not self.retractions.load_ids():
            return df
        return join_loads(df, self.retractions.read(LOAD_SCHEMA), "left_anti")

    def retracted_by(self, retraction_id: str) -> DataFrame:
        """Return the rows removed by one retraction, pruned to the affected date partitions."""
        (manifest,) = self.retractions.receipts([retraction_id]).values()
        loads = self.retractions.read(LOAD_SCHEMA, manifest["files"])
        retracted_df = join_loads(super().read(), loads, "left_semi")
        days = retracted_df.selectExpr(ARRIVAL_DAY).distinct().collect()
        return filter_by_arrival_days(retracted_df, {day for (day,) in days})


def join_loads(df: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or exclude (``left_anti``) the rows that belong to ``loads``."""
    return df.join(
        loads,
        [df[key].cast(LINEAGE_COLUMNS[key]) == loads[key] for key in LOAD_KEY],
        how,
    )
