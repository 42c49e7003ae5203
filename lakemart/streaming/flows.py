"""Read lake tables as streams and run streaming queries that checkpoint to the lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemart.catalog import Source
from lakemart.session import default_settings, parallelism_defaults
from lakemart.sources.lake import Lake
from lakemart.sources.location import Location

MAX_BYTES_PER_BATCH = 64 * 1024**3

# State grows with the number of keys, so keep it on disk in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Batch IDs are per query, and a query's ID is tied to its checkpoint."""

    flow: str
    query_id: str
    number: int

    @property
    def progress(self) -> dict[str, str | int]:
        """The progress metadata that a table commits with the batch's rows."""
        return {"query_id": self.query_id, "batch_id": self.number}


@dataclass(frozen=True)
class Flow:
    """The definition of a streaming query.

    Attributes:
        name: Determines the checkpoint location, so it must be stable across restarts.
        handle_batch: Writes a micro-batch. After a crash it is called again with the last batch.
    """

    name: str
    rows: DataFrame
    handle_batch: Callable[[DataFrame, MicroBatch], None]
    output_mode: str = "append"


def read_stream(folder: Location, schema: str) -> DataFrame:
    """Stream a folder's Parquet files as they appear, regardless of their modification times."""
    options = {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH, "maxFileAge": "36500d"}
    with default_settings(folder.spark, parallelism_defaults(folder.spark)):
        return (
            folder.spark.readStream.schema(schema)
            .options(**options)
            .parquet(folder.literal)
        )


def bronze_stream(lake: Lake, source: Source) -> DataFrame:
    """Stream a source's Bronze rows from the beginning, excluding loads already retracted."""
    table = lake.bronze(source)
    return table.without_retracted(read_stream(table.folder, source.bronze_schema))


def run_available_now(lake: Lake, flows: Sequence[Flow]) -> None:
    """Run the flows sequentially, each from its checkpoint until all available data is processed."""
    for flow in flows:
        _start_query(lake, flow, availableNow=True).awaitTermination()


def start_flows(
    lake: Lake, flows: Sequence[Flow], interval: str
) -> list[StreamingQuery]:
    """Start all flows, polling for new files every ``interval``, such as ``"5 minutes"``."""
    return [_start_query(lake, flow, processingTime=interval) for flow in flows]


def _start_query(lake: Lake, flow: Flow, **trigger: str | bool) -> StreamingQuery:
    checkpoint = lake.stream_state(flow.name) / "checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (checkpoint / "metadata").read_json()["id"]
        flow.handle_batch(batch_df, MicroBatch(flow.name, query_id, batch_id))

    writer = flow.rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # A query copies the session config when it starts.
    with default_settings(
        lake.spark, {**_STATE_DEFAULTS, **parallelism_defaults(lake.spark)}
    ):
        return writer.start(
            outputMode=flow.output_mode, checkpointLocation=checkpoint.path
        )
