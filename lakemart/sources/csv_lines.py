"""Line-based CSV reading that splits files of any size across tasks.

Spark reads a multiline CSV file in a single task, because a line alone does not show whether it
starts a record. However, a line's final quote state can be computed for both possible initial
states (inside or outside quotes), and running totals then propagate the state through the file.
This module only finds record boundaries. Fields are parsed afterwards by Spark's CSV parser.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, expr, lit, replace

from lakemart.catalog import ROW_ID_COLUMN
from lakemart.functions.csv_text import ends_in_quotes
from lakemart.operators.combine import join_dimension, union_by_name
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.sources.location import Location, parallel_map

# Orders a file's rows by the 64 KiB block where their split starts, then by their row index within
# the task that reads the split.
SCAN_POSITION = (
    "shiftleft(shiftright(_metadata.file_block_start, 16), 33)"
    " + monotonically_increasing_id() % shiftleft(1L, 33)"
)


def read_record_texts(
    files: Sequence[Location], header: Sequence[str], line_sep: str
) -> DataFrame:
    """Return the ``_uri``, position and ``text`` of every non-empty record, excluding headers.

    A single pass identifies the files with one record per line, which need no shuffle.
    The number of Spark jobs does not depend on the number of files.
    """
    unquoted = replace("text", lit('"'))
    matches_header = col("at_start") & (unquoted == ",".join(header).replace('"', ""))
    is_single_line = (F.max("opens") == 0) & (count_if(matches_header) == 1)
    file_checks = (
        _scan_lines(files, line_sep).groupBy("_uri").agg(is_single_line.alias("plain"))
    )
    single_line_uris = {row["_uri"] for row in file_checks.filter("plain").collect()}

    single_line_files = []
    multiline_files = []
    dfs = []
    for file, uri in zip(files, parallel_map(Location.uri, files), strict=True):
        (single_line_files if uri in single_line_uris else multiline_files).append(file)
    if single_line_files:
        dfs.append(_scan_lines(single_line_files, line_sep).filter(~matches_header))
    if multiline_files:
        dfs.append(
            _merge_multiline_records(_scan_lines(multiline_files, line_sep), line_sep)
        )
    return union_by_name(df.select("_uri", ROW_ID_COLUMN, "text") for df in dfs).filter(
        "text <> ''"
    )


def _scan_lines(files: Sequence[Location], line_sep: str) -> DataFrame:
    """Read each line with its position and quote state flags.

    The flags show whether a line ends inside quotes when it starts outside them (``opens``) or
    inside them (``stays``).
    """
    lines = files[0].spark.read.text([file.literal for file in files], lineSep=line_sep)
    return lines.select(
        expr("_metadata.file_path AS _uri"),
        expr(f"{SCAN_POSITION} AS {ROW_ID_COLUMN}"),
        expr("_metadata.file_block_start = 0 AS at_start"),
        col("value").alias("text"),
        ends_in_quotes("value", starts_in_quotes=False).cast("int").alias("opens"),
        ends_in_quotes("value", starts_in_quotes=True).cast("int").alias("stays"),
    )


def _merge_multiline_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Merge continuation lines into complete records and drop each file's header.

    A line's initial quote state comes from the last preceding line that ends in the same state
    however it starts (``settled``), inverted once for each toggling line in between.
    """
    toggle_expr = "int(opens > stays)"
    flagged_lines = (
        RangePartitionedRows.of(lines, ["_uri"], [ROW_ID_COLUMN])
        .with_running_totals({"flips": toggle_expr})
        .with_previous("settled", "if(opens = stays, opens + flips, NULL)")
        .rows()
        .selectExpr(
            "*", f"(coalesce(settled, 0) + flips - {toggle_expr}) % 2 = 1 AS continues"
        )
    )
    is_fragment = expr("continues OR opens = 1")
    fragments = expr(f"array_sort(collect_list(struct({ROW_ID_COLUMN}, text))).text")
    merged_records = (
        RangePartitionedRows.of(
            flagged_lines.filter(is_fragment), ["_uri"], [ROW_ID_COLUMN]
        )
        .with_running_totals({"record": "int(NOT continues)"})
        .rows()
        .groupBy("_uri", "record")
        .agg(
            F.min(ROW_ID_COLUMN).alias(ROW_ID_COLUMN),
            array_join(fragments, line_sep).alias("text"),
        )
    )
    headers = (
        flagged_lines.filter("text <> ''")
        .groupBy("_uri")
        .agg(F.min(ROW_ID_COLUMN).alias("header"))
    )
    records = union_by_name([flagged_lines.filter(~is_fragment), merged_records])
    return join_dimension(records, headers, "_uri").filter(f"{ROW_ID_COLUMN} > header")
