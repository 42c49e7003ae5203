"""Recover timestamps in alternative formats and audit the values that remain unparseable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import SOURCES_BY_NAME
from lakemart.operators.combine import union_by_name
from lakemart.operators.conform import typed
from lakemart.operators.time_layouts import (
    Layouts,
    infer_layouts,
    time_columns,
    find_unparsed_times,
    with_recovered_times,
)
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.scratch import materialize


def recover_times(
    lake: Lake,
    bronze_dfs: Mapping[str, DataFrame],
    layout_overrides: Layouts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cast and write all rows of each Bronze table, with a fallback timestamp layout per column.

    ``layout_overrides`` take precedence over inferred layouts. Returns the values that fail strict
    parsing with their recovered timestamps, and the stored audit table, which lists each column's
    layout and its counts of recovered and still unparseable values.
    """
    sources = [SOURCES_BY_NAME[name] for name in bronze_dfs]
    unparsed_df = materialize(
        union_by_name(
            find_unparsed_times(bronze_dfs[source.name], source).selectExpr(
                f"'{source.name}' AS source_name", "*"
            )
            for source in sources
        )
    )
    layouts = {**infer_layouts(unparsed_df), **(layout_overrides or {})}
    typed_dfs = {
        source.name: typed(bronze_dfs[source.name], source, layouts)
        for source in sources
    }
    dfs_by_target = {
        lake.cleaned(f"{name}_typed"): df for name, df in typed_dfs.items()
    }
    run_concurrently(
        lake.spark, lambda target: target.write(dfs_by_target[target]), dfs_by_target
    )

    recovered_df = with_recovered_times(unparsed_df, layouts)
    columns_df = literal_table(
        lake.spark,
        [
            (source.name, name, layouts.get(name))
            for source in sources
            for name in time_columns(source)
        ],
        "source_name string, column_name string, layout string",
    )
    counts_df = recovered_df.groupBy("source_name", "column_name").agg(
        expr("count(recovered_time) AS recovered"),
        expr("count_if(recovered_time IS NULL) AS still_unreadable"),
    )
    audit_df = columns_df.join(
        counts_df, ["source_name", "column_name"], "left"
    ).fillna(0)
    return recovered_df, lake.audit("time_layouts").write(audit_df).rows
