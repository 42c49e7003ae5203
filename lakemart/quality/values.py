"""Profiles of raw Bronze values. Each scans every table once and needs one large shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from lakemart.catalog import SOURCES_BY_NAME, ColumnType
from lakemart.functions.casts import PARSERS_BY_TYPE
from lakemart.functions.text import fold, quoted, strip
from lakemart.operators.combine import union_by_name
from lakemart.operators.conform import source_columns
from lakemart.sources.literals import literal_table

PARSED_KINDS = (ColumnType.NUMBER, ColumnType.WHOLE, ColumnType.TIME)


def column_profile(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null, blank, padded and distinct counts and maximum length per source column."""
    columns_df, values_df = _unpivot_columns(bronze_dfs, list(ColumnType))
    profile_df = (
        values_df.withColumn("stripped", strip("value"))
        .groupBy("column_no", "stripped")
        .agg(
            expr("count(*) AS rows"),
            expr("count_if(value <> stripped) AS padded"),
            expr("max(length(value)) AS longest"),
        )
        .groupBy("column_no")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(rows) FILTER (WHERE stripped IS NULL) AS null_count"),
            expr("sum(rows) FILTER (WHERE stripped = '') AS blank_count"),
            expr("sum(padded) AS padded_count"),
            expr("count(stripped) AS distinct_count"),
            expr("max(longest) AS max_length"),
        )
    )
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return (
        columns_df.join(profile_df, "column_no", "left")
        .drop("column_no", "kind")
        .fillna(0, count_columns)
    )


def count_failed_casts(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count failed casts per numeric and timestamp column, with the most common invalid value."""
    columns_df, values_df = _unpivot_columns(bronze_dfs, PARSED_KINDS)
    is_parseable = coalesce(
        *(
            when(
                expr(f"kind = '{column_type}'"),
                PARSERS_BY_TYPE[column_type]("value").isNotNull(),
            )
            for column_type in PARSED_KINDS
        )
    )
    failure_filter = "FILTER (WHERE failure IS NOT NULL)"
    report_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("column_no", when(~is_parseable, col("value")).alias("failure"))
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS filled"),
            expr(f"coalesce(sum(count) {failure_filter}, 0) AS failed"),
            expr(
                f"min_by(failure, struct(-count, failure)) {failure_filter} AS top_failure"
            ),
        )
    )
    return columns_df.join(report_df, "column_no", "left").selectExpr(
        "source_name",
        "column_name",
        "kind AS target_type",
        "coalesce(filled, 0) AS filled_values",
        "coalesce(failed, 0) AS failed_values",
        "failed / filled AS failure_rate",
        "top_failure",
    )


def build_city_spelling_map(location_dfs: Sequence[DataFrame]) -> DataFrame:
    """Map each ``(state, city)`` to the most common of its case and accent variants."""
    spellings_df = (
        union_by_name(location_dfs)
        .groupBy("state", "city")
        .agg(expr("count(*) AS occurrences"))
        .filter("state <> '' AND city <> ''")
    )
    variant_window = "PARTITION BY state, folded ORDER BY occurrences DESC, city"
    return spellings_df.withColumn("folded", fold("city")).selectExpr(
        "state",
        "city",
        "occurrences",
        f"first(city) OVER ({variant_window}) AS standard_city",
    )


def _unpivot_columns(
    bronze_dfs: Mapping[str, DataFrame], column_types: Sequence[ColumnType]
) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and unpivoted values for the given types, linked by ``column_no``."""
    column_metadata, value_dfs = [], []
    for source_name, bronze_df in bronze_dfs.items():
        struct_exprs = []
        for name in source_columns(bronze_df):
            column_type = SOURCES_BY_NAME[source_name].columns.get(
                name, ColumnType.FREE
            )
            if column_type in column_types:
                value_sql = f"string({quoted(name)}) AS value"
                struct_exprs.append(
                    f"struct({len(column_metadata)} AS column_no, '{column_type}' AS kind, {value_sql})"
                )
                column_metadata.append(
                    (len(column_metadata), source_name, name, column_type.value)
                )
        if struct_exprs:
            value_dfs.append(
                bronze_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
            )
    schema = "column_no int, source_name string, column_name string, kind string"
    return literal_table(
        value_dfs[0].sparkSession, column_metadata, schema
    ), union_by_name(value_dfs)
