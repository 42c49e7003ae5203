"""Exactly-once sinks that commit the query and batch IDs together with a batch's rows.

Batch IDs restart under a new checkpoint, so they are only unique in combination with the streaming
query ID. A table populated by a different query rejects the batch, rather than skipping it as
already committed or writing duplicate rows.
"""

from pyspark.sql import DataFrame

from lakemart.operators.combine import sum_by_key
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.versions import Version, VersionedTable
from lakemart.streaming.flows import MicroBatch


class CheckpointResetError(RuntimeError):
    """Raised when a stream's checkpoint differs from the one used to populate its table."""

    def __init__(self, batch: MicroBatch) -> None:
        super().__init__(
            f"The stream {batch.flow} has a new checkpoint, but its table was filled under another."
            " Restore the checkpoint, or start a new stream on input that has not been stored."
        )


def is_batch_committed(version: Version, batch: MicroBatch) -> bool:
    if version.progress.get("query_id", batch.query_id) != batch.query_id:
        raise CheckpointResetError(batch)
    return version.progress.get("batch_id", -1) >= batch.number


def append_batch(table: AppendOnlyTable, df: DataFrame, batch: MicroBatch) -> None:
    """Append a batch as one load. Other flows and batch jobs may append to the same table."""
    flow_prefix = f"{batch.flow}."
    query_prefix = f"{batch.flow}.{batch.query_id}."
    if batch.number == 0:
        if any(
            load_id.startswith(flow_prefix) and not load_id.startswith(query_prefix)
            for load_id in table.load_ids()
        ):
            raise CheckpointResetError(batch)
    elif df.isEmpty():
        return
    table.append(df, f"{query_prefix}{batch.number}")


def upsert_batch(table: VersionedTable, df: DataFrame, batch: MicroBatch) -> Version:
    """Upsert a batch and return the table version that contains it."""
    latest_version = table.latest()
    if is_batch_committed(latest_version, batch):
        _force_evaluation(df)
        return latest_version
    return table.upsert(df, **batch.progress)


def accumulate_batch(
    table: VersionedTable, changes_df: DataFrame, batch: MicroBatch, keep: str = "true"
) -> None:
    """Add a batch to a small mart's running totals, dropping rows that no longer satisfy ``keep``."""
    latest_version = table.latest()
    if is_batch_committed(latest_version, batch):
        _force_evaluation(changes_df)
        return
    totals_df = sum_by_key(
        (
            [changes_df, table.read(latest_version)]
            if latest_version.number
            else [changes_df]
        ),
        table.key,
    )
    table.replace(totals_df.filter(keep), **batch.progress)


def _force_evaluation(df: DataFrame) -> None:
    """Run a no-op write on a replayed batch, as Spark only commits state when a batch is evaluated."""
    df.write.format("noop").mode("overwrite").save()
