"""Pre-ingestion data quality checks for archived CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from lakemart.catalog import SOURCES
from lakemart.functions import csv_text
from lakemart.functions.casts import is_integer, is_number
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.records import FILE_KEY, with_header_names
from lakemart.sources.snapshots import Snapshot


def classify_records(records_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason``: ``empty``, ``misquoted``, ``short``, ``long`` or null if valid.

    Short and long records also get their expected and actual field counts.
    """
    profiled_df = records_df.withColumn("header", csv_text.strip_bom("header_text"))
    profiled_df = profiled_df.withColumns(
        {
            "sound": csv_text.is_well_formed("header")
            & csv_text.is_well_formed("record_text"),
            "expected": csv_text.field_count("header"),
            "found": csv_text.field_count("record_text"),
        }
    )
    return profiled_df.selectExpr(
        *records_df.columns,
        """CASE WHEN record_text = '' THEN 'empty'
                WHEN NOT sound THEN 'misquoted'
                WHEN found < expected THEN 'short'
                WHEN found > expected THEN 'long' END AS reason""",
        "if(reason IN ('short', 'long'), expected, NULL) AS expected_fields",
        "if(reason IN ('short', 'long'), found, NULL) AS found_fields",
    )


def quarantine_records(
    lake: Lake, records_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected records to separate partitions and return both from storage.

    The raw text is preserved. A single write produces both partitions, so each record is
    validated once and lands in exactly one.
    """
    status_expr = "if(reason IS NULL, 'accepted', 'rejected') AS verdict"
    classified_df = classify_records(records_df).selectExpr("*", status_expr)
    stored_df = (
        Snapshot(lake.quarantine("csv_records")).write(classified_df, "verdict").rows
    )
    accepted_df = stored_df.filter("verdict = 'accepted'").selectExpr(
        *records_df.columns
    )
    return accepted_df, stored_df.filter("verdict = 'rejected'").drop("verdict")


def schema_drift(records_df: DataFrame) -> DataFrame:
    """Report whether each source column is expected and how many files include or omit it."""
    headers_df = with_header_names(
        records_df.select(*FILE_KEY, "header_text").distinct()
    )
    file_count_expr = "count(DISTINCT source_file, received_at)"
    actual_df = (
        headers_df.selectExpr(*FILE_KEY, "explode(header) AS column_name")
        .groupBy("source_name", "column_name")
        .agg(
            expr(f"{file_count_expr} AS files_with"),
            expr("min(received_at) AS first_seen_at"),
            expr("max(received_at) AS last_seen_at"),
        )
    )
    expected_df = literal_table(
        records_df.sparkSession,
        [(source.name, name, True) for source in SOURCES for name in source.columns],
        "source_name string, column_name string, known boolean",
    )
    return (
        actual_df.join(expected_df, ["source_name", "column_name"], "full")
        .join(
            headers_df.groupBy("source_name").agg(expr(f"{file_count_expr} AS files")),
            "source_name",
        )
        .selectExpr(
            "source_name",
            "column_name",
            "coalesce(known, false) AS known",
            "coalesce(files_with, 0) AS files_with",
            "files - coalesce(files_with, 0) AS files_without",
            "first_seen_at",
            "last_seen_at",
        )
    )


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer each column's type per file: ``empty``, ``bigint``, ``double`` or ``string``.

    All values are scanned. They are counted by field position, and column names are joined only
    after aggregation.
    """
    header_hash_expr = "xxhash64(header_text) AS layout"
    join_keys = [*FILE_KEY, "layout", "field_no"]
    counts_df = (
        records_df.withColumn("fields", csv_text.fields("record_text"))
        .selectExpr(
            *FILE_KEY, header_hash_expr, "posexplode_outer(fields) AS (field_no, value)"
        )
        .withColumn("value", csv_text.null_if_token("value"))
        .groupBy(*join_keys)
        .agg(
            expr("count(value) AS filled"),
            count_if(is_number("value")).alias("numbers"),
            count_if(is_integer("value")).alias("integers"),
        )
    )
    column_names_df = with_header_names(
        records_df.select(*FILE_KEY, "header_text").distinct()
    ).selectExpr(
        *FILE_KEY, header_hash_expr, "posexplode(header) AS (field_no, column_name)"
    )
    return (
        column_names_df.join(counts_df, join_keys, "left")
        .groupBy(*FILE_KEY, "column_name")
        .agg(
            expr("coalesce(sum(filled), 0) AS filled_values"),
            expr("coalesce(sum(numbers), 0) AS number_values"),
            expr("coalesce(sum(integers), 0) AS integer_values"),
        )
        .selectExpr(
            "*",
            """CASE filled_values WHEN 0 THEN 'empty' WHEN integer_values THEN 'bigint'
                    WHEN number_values THEN 'double' ELSE 'string' END AS inferred_type""",
        )
    )
