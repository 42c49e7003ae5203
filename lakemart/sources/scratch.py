"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import default_settings, is_local
from lakemart.sources.location import Location

# Without this, Spark keeps a query's shuffle files until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a directory that all executors can access and that is deleted on application exit."""
    return Location(spark, _shared_root(spark)).new_temporary_folder(
        f"lakemart-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    written table supports column pruning and provides size statistics for join planning.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "step"))


class ScratchTables:
    """A context manager that tracks a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables, so pass it through :func:`materialize`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as :func:`materialize` does, and clean up its shuffle files."""
        folder = scratch_folder(df.sparkSession, "step")
        with default_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = _write_and_read_back(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed. Untracked DataFrames are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).discard()


def _write_and_read_back(df: DataFrame, folder: Location) -> DataFrame:
    target = folder / "rows"
    df.write.parquet(target.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.literal)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
