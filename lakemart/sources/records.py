"""The archive of received CSV records: one row per record, with its file's header line."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_first, expr

from lakemart.catalog import ROW_ID_COLUMN, SOURCES, Source
from lakemart.functions.csv_text import defused, fields, strip_bom
from lakemart.functions.text import quoted
from lakemart.sources.deliveries import (
    CsvFile,
    empty_load,
    add_lineage,
    resolve_header_collisions,
)
from lakemart.sources.literals import literal_table, lookup_table
from lakemart.sources.location import Location

RECORDS_SCHEMA = (
    "row_id bigint, source_name string, source_file string, received_at timestamp_ntz, "
    "header_text string, record_text string"
)

# Columns that uniquely identify a received file.
FILE_KEY = ("source_name", "source_file", "received_at")
_LAYOUT_KEY = [*FILE_KEY, "header_text"]

PART_BYTES = 32 * 1024 * 1024


def read_records(archive: Location) -> DataFrame:
    """Read archived records, each with its file's source, name, arrival time and header line."""
    return archive.spark.read.schema(RECORDS_SCHEMA).parquet(archive.literal)


def filter_records_by_source(
    records: DataFrame, sources: Iterable[Source] = SOURCES
) -> DataFrame:
    """Filter records to the given sources, excluding files from unknown sources."""
    source_names = ", ".join(f"'{source.name}'" for source in sources)
    return records.filter(f"source_name IN ({source_names})")


def with_header_names(df: DataFrame) -> DataFrame:
    """Add ``header``, the array of column names parsed from ``header_text``."""
    stripped_df = df.withColumn("header", strip_bom("header_text"))
    return stripped_df.withColumn("header", fields("header"))


def parse_records(records: DataFrame, source: Source) -> DataFrame:
    """Parse one source's archived records into Bronze rows, without writing intermediate files.

    Each distinct header line is parsed once to map every column to its field index.
    """
    headers_df = with_header_names(records.select("header_text").distinct())
    headers = {text: tuple(names) for text, names in headers_df.collect()}
    if not headers:
        return empty_load(records.sparkSession, source)

    resolved = resolve_header_collisions(set(headers.values()), source)
    columns = list(
        dict.fromkeys(name for header in sorted(resolved) for name in resolved[header])
    )

    def get_field_indices(names: list[str]) -> list[int | None]:
        return [names.index(name) if name in names else None for name in columns]

    index_lookup = lookup_table(
        records.sparkSession,
        [
            (text, get_field_indices(resolved[header]))
            for text, header in headers.items()
        ],
        "header_text string, places array<int>",
    )
    non_empty_df = records.filter("record_text <> ''").join(index_lookup, "header_text")
    parsed_df = non_empty_df.withColumn("fields", fields("record_text"))
    value_exprs = [
        f"get(fields, places[{i}]) AS {quoted(name)}" for i, name in enumerate(columns)
    ]
    return add_lineage(
        parsed_df.selectExpr(ROW_ID_COLUMN, "received_at", "source_file", *value_exprs),
        source,
    )


def unpack_records(
    records: DataFrame, landing_dir: Location, part_bytes: int = PART_BYTES
) -> list[CsvFile]:
    """Write archived records to CSV files in a new directory and return the files' metadata.

    Each file is split by size into parts with their own header, so no single task has to write or
    read a large file. Each record keeps its ``row_id`` as its position. Empty records represent
    blank lines and are skipped. Only the file listing, one row per file and header, is collected
    to the driver.
    """
    num_parts = expr(
        f"int(sum(octet_length(record_text)) div {part_bytes}) + 1 AS parts"
    )
    layouts = sorted(
        with_header_names(records.groupBy(*_LAYOUT_KEY).agg(num_parts)).collect()
    )
    output_dir = landing_dir / uuid4().hex
    _write_parts(records, layouts, output_dir)
    return [
        CsvFile(
            source=layout.source_name,
            name=layout.source_file,
            received_at=layout.received_at,
            path=(output_dir / f"file={i}").path,
            header=tuple(layout.header),
            in_parts=True,
        )
        for i, layout in enumerate(layouts)
    ]


def _write_parts(
    records: DataFrame, layouts: Sequence[Row], output_dir: Location
) -> None:
    """Write ``file=<layout index>/part=<n>`` partitions, each starting with its header line."""
    spark = records.sparkSession
    indexed_layouts = [
        (i, layout.parts, *layout[:4]) for i, layout in enumerate(layouts)
    ]
    schema = (
        "file int, parts int, "
        "source_name string, source_file string, received_at timestamp_ntz, header_text string"
    )
    header_lines = (
        literal_table(spark, indexed_layouts, schema)
        .withColumn("text", strip_bom("header_text"))
        .withColumns(
            {"text": defused("text"), "part": expr("explode(sequence(0, parts - 1))")}
        )
        .selectExpr("file", "part", f"'{ROW_ID_COLUMN},' || text AS line")
    )
    record_lines = (
        records.filter("record_text <> ''")
        .join(lookup_table(spark, indexed_layouts, schema), _LAYOUT_KEY)
        .withColumns(
            {"text": defused("record_text"), "part": expr("pmod(hash(row_id), parts)")}
        )
        .selectExpr("file", "part", "row_id", "row_id || ',' || text AS line")
    )
    num_partitions = spark.sparkContext.defaultParallelism + sum(
        layout.parts - 1 for layout in layouts
    )
    lines = (
        record_lines.unionByName(header_lines, allowMissingColumns=True)
        .repartition(num_partitions, "file", "part")
        .sortWithinPartitions("file", "part", asc_nulls_first("row_id"))
        .drop("row_id")
    )
    writer = lines.write.partitionBy("file", "part").option("maxRecordsPerFile", 0)
    writer.text(output_dir.path, lineSep="\n")
