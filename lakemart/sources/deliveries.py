"""Discover delivered CSV files and read them as strings, using each file's own header."""

import csv
import hashlib
import io
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv

from lakemart.catalog import LINEAGE_COLUMNS, ROW_ID_COLUMN, Source
from lakemart.functions.csv_text import null_if_token
from lakemart.functions.text import quoted
from lakemart.operators.combine import union_by_name
from lakemart.session import default_settings, parallelism_defaults
from lakemart.sources.csv_lines import read_record_texts
from lakemart.sources.literals import literal_table, lookup_table
from lakemart.sources.location import Location, parallel_map
from lakemart.sources.snapshots import CSV_DIALECT

type Header = tuple[str, ...]

# Initial read size for a header, doubled until it covers the whole header record.
HEADER_READ_BYTES = 16 * 1024

# Spark's parser preallocates space for this many fields beyond those in the header.
MAX_EXTRA_FIELDS = 20_480

_INTERNAL_COLUMNS = ("received_at", "_uri", "_rank", "_metadata", "_corrupt_record")


@dataclass(frozen=True)
class CsvFile:
    """A delivered file, or the subset of its records that share a header.

    Attributes:
        source: Source name.
        name: Base file name, stored as ``source_file``.
        received_at: Arrival time, stored as ``ingestion_timestamp``.
        path: Storage path.
        header: Column names.
        line_end: Record separator.
        in_parts: Whether ``path`` is a directory of ``part=<n>`` partitions, each with a header.
            If so, each record starts with an extra field holding its position in the whole file.
    """

    source: str
    name: str
    received_at: datetime
    path: str
    header: Header
    line_end: str = "\n"
    in_parts: bool = False

    @classmethod
    def inspect(cls, file: Location, source: Source, received_at: datetime) -> Self:
        """Build a file's metadata from its header, without reading the rest of the file."""
        _require_file(file)
        return cls(source.name, file.name, received_at, file.path, *_read_header(file))

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        received_at = datetime.fromisoformat(data["received_at"])
        return cls(
            **{**data, "received_at": received_at, "header": tuple(data["header"])}
        )

    def to_json(self) -> dict[str, Any]:
        return {**asdict(self), "received_at": self.received_at.isoformat()}


def find_files(
    folder: Location, sources: Iterable[Source], run_time: datetime
) -> list[CsvFile]:
    """List the sources' files in ``<folder>/<domain>/``, with ``run_time`` as their arrival time.

    Raises:
        FileNotFoundError: If a source has no file.
        ValueError: If a file name matches more than one source.
    """
    matches = []
    for source in sources:
        pattern = f"{source.domain}/{source.file_pattern}.{{csv,csv.gz,csv.bz2}}"
        files = [
            file
            for file in folder.glob(pattern)
            if not file.name.startswith((".", "_"))
        ]
        if not files:
            raise FileNotFoundError(
                f"No {source.name} file: nothing matches {folder / pattern}"
            )
        matches += [(file, source) for file in files]
    for path, match_count in Counter(file.path for file, _ in matches).items():
        if match_count > 1:
            raise ValueError(
                f"The name of {path} fits several sources; ingest it by its path"
            )
    return parallel_map(lambda match: CsvFile.inspect(*match, run_time), matches)


def require_files(spark: SparkSession, files: Iterable[CsvFile]) -> None:
    """Raise ``FileNotFoundError`` with the file name if any file is missing."""
    parallel_map(
        lambda file: _require_file(Location(spark, file.path), file.name), list(files)
    )


def delivery_id(files: Iterable[CsvFile]) -> str:
    """Return a deterministic ID for a set of files."""
    file_keys = sorted(
        {(file.source, file.name, file.received_at.isoformat()) for file in files}
    )
    return hashlib.sha256(json.dumps(file_keys).encode()).hexdigest()[:24]


def read_files(
    spark: SparkSession,
    source: Source,
    files: Sequence[CsvFile],
    existing_columns: Iterable[str] = (),
) -> DataFrame:
    """Read one source's files as Bronze rows with position, raw string and lineage columns.

    Spark applies one header to all files in a scan, so files are grouped by header, scanned and
    then unioned by name. Short records are padded with nulls and extra fields are dropped. Only
    files with multiline fields need a shuffle, and the number of Spark jobs scales with the number
    of distinct headers rather than the number of files.

    Args:
        existing_columns: Columns already present in the source's table.
    """
    files = [file for file in files if file.header]
    if not files:
        return empty_load(spark, source)

    columns = resolve_header_collisions(
        {file.header for file in files}, source, existing_columns
    )
    file_groups = defaultdict(list)
    for file in files:
        scan = _scan_parts if file.in_parts else _scan_files
        file_groups[scan, file.header, file.line_end, file.in_parts].append(file)
    dfs = [
        scan(spark, group, columns[header])
        for (scan, header, *_), group in file_groups.items()
    ]

    source_file_or_error = expr(
        "coalesce(source_file, raise_error('Read an unexpected file: ' || _uri))"
    )
    joined_df = union_by_name(dfs).join(
        _build_lineage_lookup(spark, files), "_uri", "left"
    )
    return add_lineage(
        joined_df.withColumn("source_file", source_file_or_error).drop("_uri"), source
    )


def empty_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return an empty Bronze DataFrame with the source's known columns."""
    empty_df = literal_table(spark, [], source.bronze_schema)
    return empty_df.drop(*source.columns) if source.open_schema else empty_df


def add_lineage(records: DataFrame, source: Source) -> DataFrame:
    """Convert records with a position, ``received_at`` and ``source_file`` to Bronze rows."""
    metadata_columns = (ROW_ID_COLUMN, "received_at", "source_file")
    data_columns = [name for name in records.columns if name not in metadata_columns]
    return records.withColumns(
        {name: null_if_token(name) for name in data_columns}
    ).selectExpr(
        ROW_ID_COLUMN,
        *map(quoted, data_columns),
        "received_at AS ingestion_timestamp",
        "date(received_at) AS ingestion_date",
        "source_file",
        f"'{source.domain}' AS data_source",
    )


def resolve_header_collisions(
    headers: Collection[Header], source: Source, existing_columns: Iterable[str] = ()
) -> dict[Header, list[str]]:
    """Map each header to its stored column names, renaming any that collide.

    Spark column names are case-insensitive, so ``Price`` would collide with ``price``, and an
    incoming ``source_file`` with the lineage column. Such columns are suffixed with a hash of their
    name. Empty or duplicate names are suffixed with their position. No field is dropped.
    """
    incoming_columns = sorted(
        {name for header in headers for name in header}, reverse=True
    )
    canonical_names = dict.fromkeys(
        [ROW_ID_COLUMN, *LINEAGE_COLUMNS, *_INTERNAL_COLUMNS]
    )
    for name in [
        *(() if source.open_schema else source.columns),
        *existing_columns,
        *incoming_columns,
    ]:
        canonical_names.setdefault(name.lower(), name)

    def resolve_name(header: Header, index: int) -> str:
        name = header[index]
        if not name or name in header[:index]:
            return f"{name}~column{index + 1}"
        # Spark would substitute "${...}" with a config value or an environment variable.
        if canonical_names[name.lower()] == name and "${" not in name:
            return name
        return f"{name.replace('$', '_')}~{zlib.crc32(name.encode()):08x}"

    return {
        header: [resolve_name(header, i) for i in range(len(header))]
        for header in headers
    }


def _require_file(file: Location, name: str | None = None) -> None:
    if not file.exists():
        raise FileNotFoundError(f"Source file {name or file.name} is missing: {file}")


def _read_header(file: Location) -> tuple[Header, str]:
    """Return the column names and line separator of the first non-empty record, of any length."""
    read_size = HEADER_READ_BYTES
    while True:
        content = file.first_bytes(read_size)
        text = content.decode("utf-8-sig", errors="replace")
        buffer = io.StringIO(text, newline="")
        header = tuple(next(filter(None, csv.reader(buffer)), ()))
        if buffer.tell() < len(text) or len(content) < read_size:
            consumed = text[: buffer.tell()] if header else ""
            return header, consumed[len(consumed.rstrip("\r\n")) :] or "\n"
        read_size *= 2


def _scan_files(
    spark: SparkSession, files: Sequence[CsvFile], columns: Sequence[str]
) -> DataFrame:
    """Read delivered files with the same parsing rules regardless of size or quoting."""
    locations = [Location(spark, file.path) for file in files]
    with default_settings(spark, parallelism_defaults(spark)):
        records = read_record_texts(locations, files[0].header, files[0].line_end)
    # from_csv treats U+FFFF as the end of a record, so escape it and restore it after parsing.
    escaped = expr(r"replace(replace(text, '\ufffe', '\ufffeE'), '\uffff', '\ufffeF')")
    unescape_template = (
        r"replace(replace(text.{0}, '\ufffeF', '\uffff'), '\ufffeE', '\ufffe') AS {0}"
    )
    parsed = from_csv(escaped, _text_schema(columns), _csv_options(columns))
    value_exprs = map(unescape_template.format, map(quoted, columns))
    return records.withColumn("text", parsed).selectExpr(
        ROW_ID_COLUMN, *value_exprs, "_uri"
    )


def _scan_parts(
    spark: SparkSession, files: Sequence[CsvFile], columns: Sequence[str]
) -> DataFrame:
    """Read unpacked part files, which are small, correctly quoted and include record positions."""
    with default_settings(spark, parallelism_defaults(spark)):
        records = spark.read.csv(
            [Location(spark, file.path).literal for file in files],
            schema=f"{ROW_ID_COLUMN} bigint, {_text_schema(columns)}",
            multiLine=True,
            lineSep=files[0].line_end,
            recursiveFileLookup=True,
            **_csv_options(columns),
        )
    path_col = "_metadata.file_path"
    uri_expr = f"left({path_col}, length({path_col}) - length(substring_index({path_col}, '/', -2)) - 1)"
    return records.selectExpr(
        ROW_ID_COLUMN, *map(quoted, columns), f"{uri_expr} AS _uri"
    )


def _text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in columns)


def _csv_options(columns: Sequence[str]) -> dict[str, Any]:
    return {**CSV_DIALECT, "maxColumns": len(columns) + MAX_EXTRA_FIELDS}


def _build_lineage_lookup(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    def to_lineage_row(file: CsvFile) -> tuple[str, datetime, str]:
        return Location(spark, file.path).uri(), file.received_at, file.name

    schema = "_uri string, received_at timestamp_ntz, source_file string"
    return lookup_table(spark, parallel_map(to_lineage_row, files), schema)
