"""Exactly-once appends to a plain Parquet directory."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from lakemart.session import default_settings, parallelism_defaults
from lakemart.sources.location import Location, parallel_map

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``rows`` metric counts the rows written."""
    observation = Observation()
    return df.observe(observation, expr("count(*) AS rows")), observation


@dataclass(frozen=True)
class AppendOnlyTable:
    """A plain Parquet directory with idempotent, crash-safe appends, readable by any tool.

    Each load is written to a hidden staging directory, committed by writing a manifest, and then
    moved into the table. Uncommitted loads are never visible and committed loads are never
    rewritten. If a move is interrupted, the next reader or writer completes it.
    """

    folder: Location
    partition_column: str | None = None

    def append(self, df: DataFrame, load_id: str, **metadata: Any) -> int:
        """Append the rows unless ``load_id`` is already committed, and return the load's row count.

        The manifest stores ``metadata`` alongside the load's ``rows`` count and data ``files``.
        """
        if (committed_count := self.rows_loaded(load_id)) is not None:
            self.finish_moves()
            return committed_count
        staging_dir = self.folder / "_staging" / f"{load_id}.{uuid4().hex}"
        row_count = self._stage(df, staging_dir)
        staged_files = staging_dir.glob(
            "*/*.parquet" if self.partition_column else "*.parquet"
        )
        files = [
            file.path.rpartition(f"/{staging_dir.name}/")[2] for file in staged_files
        ]
        manifest = {
            "attempt": staging_dir.name,
            "rows": row_count,
            "files": files,
            **metadata,
        }
        self._receipt(load_id).create_json(manifest)
        self.finish_moves()
        staging_dir.discard()
        return row_count

    def rows_loaded(self, load_id: str) -> int | None:
        """Return the row count of a committed load, or ``None`` if there is no such load."""
        manifest_file = self._receipt(load_id)
        return manifest_file.read_json()["rows"] if manifest_file.exists() else None

    def load_ids(self) -> set[str]:
        """Return the IDs of all committed loads without reading any data."""
        return {
            file.name.removesuffix(".json")
            for file in (self.folder / "_loads").glob("*.json")
        }

    def receipts(self, load_ids: Collection[str]) -> dict[str, dict[str, Any]]:
        manifests = parallel_map(
            lambda load_id: self._receipt(load_id).read_json(), load_ids
        )
        return dict(zip(load_ids, manifests, strict=True))

    def read(self, schema: str | None = None, files: Collection[str] = ()) -> DataFrame:
        """Read all loads, or only the given ``files`` from manifests, aligning columns by name.

        Passing a schema avoids reading each file's footer.

        Raises:
            FileNotFoundError: If the directory is missing or has no file to infer a schema from.
        """
        self.finish_moves()
        if not self.folder.exists():
            raise FileNotFoundError(f"No table at {self.folder}")
        spark = self.folder.spark
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        )
        paths = [(self.folder / file).literal for file in files] or [
            self.folder.literal
        ]
        try:
            with default_settings(spark, parallelism_defaults(spark)):
                return reader.option("basePath", self.folder.path).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise FileNotFoundError(f"No data file in {self.folder}") from error
            raise

    def finish_moves(self) -> None:
        """Move any remaining staged files of committed loads into the table, in parallel."""
        staged = (self.folder / "_staging").glob("*/[^_.]*")
        for attempt_id in filter(
            self._is_committed, {entry.parent.name for entry in staged}
        ):
            entries = [entry for entry in staged if entry.parent.name == attempt_id]
            moves = parallel_map(self._moves, entries)
            parallel_map(
                lambda move: Location.move_to(*move), list(chain.from_iterable(moves))
            )

    def _moves(self, entry: Location) -> list[tuple[Location, Location]]:
        """Return (source, target) pairs: one per file for an existing partition, otherwise one."""
        target = self.folder / entry.name
        if self.partition_column and target.exists():
            return [(file, target / file.name) for file in entry.glob("*.parquet")]
        return [(entry, target)]

    def _stage(self, df: DataFrame, staging_dir: Location) -> int:
        observed_df, observation = counted(df)
        observed_df.write.parquet(staging_dir.path, partitionBy=self.partition_column)
        row_count = observation.get["rows"]
        if self.partition_column and not row_count:
            # An empty partitioned write creates no files, so the table would have no schema.
            null_partition = staging_dir / f"{self.partition_column}={_NULL_PARTITION}"
            df.drop(self.partition_column).limit(0).write.parquet(null_partition.path)
        return row_count

    def _is_committed(self, attempt_id: str) -> bool:
        manifest_file = self._receipt(attempt_id.rpartition(".")[0])
        return (
            manifest_file.exists()
            and manifest_file.read_json()["attempt"] == attempt_id
        )

    def _receipt(self, load_id: str) -> Location:
        return self.folder / "_loads" / f"{load_id}.json"
