"""Versioned tables that are updated incrementally instead of being rebuilt."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakemart.functions.text import quoted
from lakemart.operators.arrivals import get_first_row_per_key
from lakemart.operators.combine import join_dimension, union_by_name
from lakemart.sources.location import Location

# Tiered compaction: every 16th commit merges the previous 15, every 256th also merges the 15
# compacted folders, and so on. This keeps the folder count low and rewrites a row O(log n) times.
FOLD_EVERY = 16


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first commit."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet folder per commit and a transaction log listing the active folders.

    A commit writes only its own rows. They become visible atomically with the job's progress when
    the log entry is created, so a failed job leaves the previous version readable and is safe to
    retry. Concurrent writers are not supported.

    Attributes:
        key: Upsert key columns. A newer row replaces an older one with the same key. Without a
            key, rows are appended.
        alive: SQL predicate. A key is treated as deleted if its latest row does not satisfy it.
        transient: Whether most keys are short-lived. If so, each compaction rewrites the whole
            table without the deleted keys, so read cost scales with live rows, not with history.
    """

    folder: Location
    key: tuple[str, ...] = ()
    alive: str = "true"
    transient: bool = False

    def latest(self) -> Version:
        """Return the latest version, using binary search to avoid listing a long log."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._entry(mid).exists() else (low, mid)
        return self.version(low)

    def version(self, number: int) -> Version:
        return Version(**self._entry(number).read_json()) if number else Version()

    def read(
        self, version: Version | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given version (the latest by default), optionally filtered to ``keys``."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return join_dimension(df, keys, keys.columns, "left_semi").select(
                *map(quoted, df.columns)
            )

        return self.read_part(version or self.latest(), filter_by_keys)

    def read_part(
        self, version: Version, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a subset of a version's keys, applying ``prefilter`` before the shuffle."""
        df = prefilter(self._scan(version, version.folders))
        latest_df = self._newest(df) if len(version.folders) > 1 else df
        return latest_df.filter(self.alive).drop("_version")

    def superseded(self, keep: int = 2) -> list[Location]:
        """List the folders that can be expired because the last ``keep`` versions do not use them.

        Streams also read the previous version. Folders of an in-progress commit are excluded.
        """
        latest_number = self.latest().number
        retained = map(
            self.version,
            range(max(latest_number - max(keep, 1), 0) + 1, latest_number + 1),
        )
        referenced = {name for version in retained for name in version.folders}
        unreferenced = (
            folder
            for folder in self.folder.glob("v[0-9]*-*")
            if folder.name not in referenced
        )
        return [
            folder
            for folder in unreferenced
            if int(folder.name[1:].partition("-")[0]) <= latest_number
        ]

    def changes(self, version: Version) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        df = self._scan(version, version.folders[-1:])
        return df.filter(f"_version = {version.number}").drop("_version")

    def upsert(self, rows: DataFrame, **progress: Any) -> Version:
        """Upsert the rows, which must have unique keys, and commit the job's progress with them."""
        previous = self.latest()
        versioned_df = rows.selectExpr("*", f"{previous.number + 1} AS _version")
        retained_folders = previous.folders
        number = previous.number + 1
        if self.transient and number % FOLD_EVERY == 0:
            merged_df = self._newest(
                union_by_name([versioned_df, self._scan(previous, retained_folders)])
            )
            compacted_df = merged_df.filter(f"({self.alive}) OR _version = {number}")
            return self._commit(previous, compacted_df, [], progress)
        while number % FOLD_EVERY == 0:
            retained_folders = retained_folders[: 1 - FOLD_EVERY]
            number = number // FOLD_EVERY
        if folders_to_compact := previous.folders[len(retained_folders) :]:
            versioned_df = self._newest(
                union_by_name([versioned_df, self._scan(previous, folders_to_compact)])
            )
        return self._commit(previous, versioned_df, retained_folders, progress)

    def replace(self, rows: DataFrame, **progress: Any) -> Version:
        """Overwrite the table with the rows, and commit the job's progress with them."""
        previous = self.latest()
        versioned_df = rows.selectExpr("*", f"{previous.number + 1} AS _version")
        return self._commit(previous, versioned_df, [], progress)

    def _commit(
        self,
        previous: Version,
        rows: DataFrame,
        retained_folders: list[str],
        progress: Mapping[str, Any],
    ) -> Version:
        number = previous.number + 1
        folder_name = f"v{number:08d}-{uuid4().hex[:12]}"
        rows.write.parquet((self.folder / folder_name).path)
        schema = rows.schema.jsonValue()
        if retained_folders:
            fields = {
                column["name"]: column
                for column in previous.schema["fields"] + schema["fields"]
            }
            schema["fields"] = list(fields.values())
        version = Version(
            number,
            [*retained_folders, folder_name],
            schema,
            {**previous.progress, **progress},
        )
        self._entry(number).create_json(asdict(version))
        return version

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"No table at {self.folder}")
        reader = self.folder.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*((self.folder / name).literal for name in folders))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            get_first_row_per_key(rows, self.key, ["_version DESC"])
            if self.key
            else rows
        )

    def _entry(self, number: int) -> Location:
        return self.folder / "_log" / f"{number:08d}.json"
