"""Fallback timestamp parsing for feeds with non-ISO date formats.

Each column uses a single layout, so 03/04/2022 resolves to the same date in every row. ISO values
are always parsed as ISO; the layout applies only to values that fail strict parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from lakemart.catalog import ColumnType, Source
from lakemart.functions.casts import DATE_LAYOUTS, to_time, to_time_with_layout

type Layouts = Mapping[str, str | None]


def time_columns(source: Source) -> list[str]:
    return [name for name, dtype in source.columns.items() if dtype is ColumnType.TIME]


def find_unparsed_times(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return ``row_id``, ``column_name`` and ``raw_value`` for times that fail strict parsing."""
    column_structs = [
        struct(lit(name).alias("column_name"), when(to_time(name).isNull(), col(name)))
        for name in time_columns(source)
    ]
    unpivoted_df = raw_df.select(
        "row_id", inline(array(*column_structs)).alias("column_name", "raw_value")
    )
    return unpivoted_df.filter("raw_value IS NOT NULL")


def infer_layouts(unparsed_df: DataFrame) -> Layouts:
    """Return the layout that parses the most values in each column, or None if none match.

    Ties are broken by the order of ``DATE_LAYOUTS``.
    """
    count_exprs = (
        count(to_time_with_layout("raw_value", layout)) for layout in DATE_LAYOUTS
    )
    return {
        name: list(DATE_LAYOUTS)[counts.index(max(counts))] if any(counts) else None
        for name, *counts in unparsed_df.groupBy("column_name")
        .agg(*count_exprs)
        .collect()
    }


def with_recovered_times(unparsed_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add ``layout`` and ``recovered_time`` columns. The latter is null if parsing fails."""
    layout_col: Column = when(lit(False), lit(None).cast("string"))
    for name, layout in layouts.items():
        layout_col = layout_col.when(col("column_name") == name, layout)
    parsed_times = (
        when(layout_col == candidate, to_time_with_layout("raw_value", candidate))
        for candidate in DATE_LAYOUTS
    )
    return unparsed_df.withColumns(
        {"layout": layout_col, "recovered_time": coalesce(*parsed_times)}
    )
