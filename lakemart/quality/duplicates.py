"""Deduplicate Silver tables by business key and report counts of the dropped rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, SOURCES_BY_NAME, Source
from lakemart.functions.casts import PARSERS_BY_TYPE
from lakemart.functions.text import quoted
from lakemart.operators.combine import join_dimension, union_by_name
from lakemart.operators.conform import keyed, typed
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.snapshots import Snapshot


def deduplicate(
    lake: Lake, source: Source, bronze_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write a source's deduplicated and quarantine tables, and return both read from storage.

    Raw rows that need review are quarantined: those with a null business key (``null_key``) and
    those that differ from the retained row (``conflict``). Duplicates of that row are dropped.
    """
    deduped_df = (
        lake.cleaned(f"{source.name}_keyed").write(keyed(bronze_df, source)).rows
    )
    content_sql, arrival_sql = (
        f"struct({', '.join(columns)})"
        for columns in (source.columns, ARRIVAL_ORDER_COLUMNS)
    )

    # Cast only the join keys up front. Other columns are cast only for the few dropped rows.
    join_keys = {
        f"typed_{name}": PARSERS_BY_TYPE[source.columns[name]](name)
        for name in source.business_key
    }
    retained_df = deduped_df.selectExpr(
        *(f"{name} AS typed_{name}" for name in source.business_key),
        f"{content_sql} AS kept_content",
        f"{arrival_sql} AS kept_arrival",
    )
    dropped_df = (
        join_dimension(
            bronze_df.withColumns(join_keys), retained_df, list(join_keys), "left"
        )
        .filter(f"{arrival_sql} IS DISTINCT FROM kept_arrival")
        .withColumn("raw", struct(*map(quoted, bronze_df.columns)))
    )
    reason_sql = f"""CASE WHEN kept_arrival IS NULL THEN 'null_key'
                      WHEN {content_sql} IS DISTINCT FROM kept_content THEN 'conflict' END AS reason"""
    rejected_df = (
        typed(dropped_df, source)
        .selectExpr("raw.*", reason_sql)
        .filter("reason IS NOT NULL")
    )
    return (
        deduped_df,
        Snapshot(lake.quarantine(f"{source.name}_keyed")).write(rejected_df).rows,
    )


def deduplicate_all(lake: Lake, bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate sources concurrently and count rows per outcome from the written tables."""

    def deduplicate_and_label(name: str) -> DataFrame:
        deduped_df, rejected_df = deduplicate(
            lake, SOURCES_BY_NAME[name], bronze_dfs[name]
        )
        outcomes = [
            (bronze_dfs[name], "'bronze'"),
            (deduped_df, "'kept'"),
            (rejected_df, "reason"),
        ]
        return union_by_name(
            df.selectExpr(f"'{name}' AS source_name", f"{outcome_sql} AS outcome")
            for df, outcome_sql in outcomes
        )

    source_names_df = literal_table(
        lake.spark, [(name,) for name in bronze_dfs], "source_name string"
    )
    outcome_names = ("bronze", "null_key", "kept", "conflict")
    return (
        union_by_name(
            [
                source_names_df,
                *run_concurrently(lake.spark, deduplicate_and_label, bronze_dfs),
            ]
        )
        .groupBy("source_name")
        .agg(
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}_rows")
                for outcome in outcome_names
            )
        )
        .selectExpr(
            "source_name",
            "bronze_rows",
            "null_key_rows",
            "kept_rows",
            "bronze_rows - null_key_rows - kept_rows - conflict_rows AS repeat_rows",
            "conflict_rows",
        )
    )
