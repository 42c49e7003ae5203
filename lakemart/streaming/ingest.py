"""Continuous ingestion of archived CSV records into Bronze."""

from pyspark.sql import DataFrame

from lakemart.catalog import Source
from lakemart.sources.lake import Lake
from lakemart.sources.location import Location
from lakemart.sources.records import (
    RECORDS_SCHEMA,
    parse_records,
    filter_records_by_source,
)
from lakemart.streaming.flows import MicroBatch, Flow, read_stream
from lakemart.streaming.sinks import append_batch


def ingest_flows(
    lake: Lake, landing_folder: Location, source: Source, name: str = "ingest"
) -> list[Flow]:
    """Build a flow that appends a source's records to Bronze from Parquet files in ``landing_folder``.

    Each batch is written as one Bronze load, which makes replays idempotent and lets streaming
    and batch loads share the table. Each landing folder needs a unique ``name``.
    """

    def append_to_bronze(records_df: DataFrame, batch: MicroBatch) -> None:
        append_batch(lake.bronze(source), parse_records(records_df, source), batch)

    records_df = filter_records_by_source(
        read_stream(landing_folder, RECORDS_SCHEMA), [source]
    )
    return [Flow(f"{name}_{source.name}", records_df, append_to_bronze)]
