"""Type casting and deduplication of raw tables.

* **typed**: all rows, with strings trimmed and numbers and timestamps parsed.
* **conformed**: input to the published marts. Typed, with the Silver snapshot's deduplication,
  which applies only to orders. Duplicates in other tables are retained.
* **keyed**: input to analytics. Typed and deduplicated by business key, so loading a file twice
  does not change the result.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lakemart.catalog import LINEAGE_COLUMNS, ROW_ID_COLUMN, ColumnType, Source
from lakemart.functions.casts import PARSERS_BY_TYPE, to_time, to_time_with_layout
from lakemart.functions.text import quoted
from lakemart.operators.arrivals import get_earliest_records


def typed(
    raw: DataFrame, source: Source, time_formats: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Cast columns to their declared types. Missing ones are skipped; unknown ones pass through.

    ``time_formats`` maps column names to a fallback date format for non-ISO timestamps.
    """
    timestamp_exprs = {
        name: coalesce(to_time(name), to_time_with_layout(name, time_format))
        for name, time_format in (time_formats or {}).items()
        if time_format
        and name in raw.columns
        and source.columns.get(name) is ColumnType.TIME
    }
    df = _conform_columns(raw, source, source.columns.keys() - timestamp_exprs.keys())
    return df.withColumns(timestamp_exprs) if timestamp_exprs else df


def snapshot(raw: DataFrame, source: Source) -> DataFrame:
    """Deduplicate Bronze history for Silver by snapshot key, if any, leaving values unchanged."""
    return (
        get_earliest_records(raw, source.snapshot_key) if source.snapshot_key else raw
    )


def conformed(raw: DataFrame, source: Source) -> DataFrame:
    """Return the typed snapshot. Non-key columns are cast first to reduce shuffle size."""
    non_key_cols = [name for name in source.columns if name not in source.snapshot_key]
    deduplicated = snapshot(_conform_columns(raw, source, non_key_cols), source)
    return _conform_columns(deduplicated, source, source.snapshot_key)


def keyed(raw: DataFrame, source: Source) -> DataFrame:
    """Return the earliest typed row per non-null business key, or all rows if no key is defined."""
    df = typed(raw, source)
    if not source.business_key:
        return df
    return get_earliest_records(
        df.filter(key_not_null_condition(source)), source.business_key
    )


def key_not_null_condition(source: Source) -> str:
    """Build a SQL predicate requiring every business key column to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in source.business_key)


def source_columns(raw: DataFrame) -> list[str]:
    """Return the columns from the source files, excluding row ID and lineage columns."""
    return [
        name for name in raw.columns if name not in (ROW_ID_COLUMN, *LINEAGE_COLUMNS)
    ]


def with_expected_columns(raw: DataFrame, source: Source) -> DataFrame:
    """Add missing expected columns as nulls, keeping any extra columns from schema drift."""
    if source.open_schema:
        return raw
    extra_cols = [name for name in source_columns(raw) if name not in source.columns]
    with_row_id = (
        raw
        if ROW_ID_COLUMN in raw.columns
        else raw.selectExpr("*", f"bigint(NULL) AS {ROW_ID_COLUMN}")
    )
    return select_or_null(
        with_row_id, [ROW_ID_COLUMN, *source.columns, *extra_cols, *LINEAGE_COLUMNS]
    )


def select_or_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, filling missing ones with string-typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            quoted(name) if name in existing_cols else f"string(NULL) AS {quoted(name)}"
            for name in columns
        )
    )


def _conform_columns(
    raw: DataFrame, source: Source, columns: Iterable[str]
) -> DataFrame:
    existing_cols = set(raw.columns)
    cast_exprs = {
        name: PARSERS_BY_TYPE[source.columns[name]](name)
        for name in columns
        if name in existing_cols and source.columns[name] in PARSERS_BY_TYPE
    }
    return raw.withColumns(cast_exprs) if cast_exprs else raw
