"""Deduplicate a stream by arrival order rather than processing order.

``dropDuplicates`` keeps whichever row it processes first. Here the state store tracks the earliest
row seen for each key, so an older, backfilled row can replace one that was already counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS
from lakemart.sources.versions import VersionedTable
from lakemart.streaming.flows import MicroBatch
from lakemart.streaming.sinks import upsert_batch


def new_first_arrivals(
    stream_df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Emit, in update mode, the rows of each batch that are the earliest seen for their key.

    ``displaces`` is true if an earlier batch already emitted a row for the key. The current
    timestamp identifies the batch: Spark holds it constant per batch and restores it on replay.
    """
    tagged_df = stream_df.selectExpr("*", "current_timestamp() AS batch")
    return (
        tagged_df.groupBy(*key_columns)
        .agg(
            expr(
                f"min(struct({', '.join([*ARRIVAL_ORDER_COLUMNS, 'batch', *value_columns])})) AS earliest"
            ),
            expr("min(batch) <> max(batch) AS displaces"),
        )
        .filter("earliest.batch = current_timestamp()")
        .selectExpr(
            *key_columns,
            *(f"earliest.{name} AS {name}" for name in value_columns),
            "displaces",
        )
    )


def record_signed_changes(
    dedup_table: VersionedTable, arrivals_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Upsert a batch of first arrivals and return its changelog: ``sign`` 1 adds, -1 retracts.

    Previously counted rows are only looked up when the batch replaces some of them. As long as
    loads arrive in order, the cost of a batch does not grow with the size of the history.
    """
    version = upsert_batch(dedup_table, arrivals_df, batch)
    upserted_df = dedup_table.changes(version)
    changes_df = upserted_df.selectExpr("*", "1L AS sign")
    replacements_df = upserted_df.filter("displaces")
    if not replacements_df.isEmpty():
        # Wrap the join key in a struct to make the join null-safe.
        join_key_expr = f"struct({', '.join(dedup_table.key)}) AS whole_key"
        retractions_df = (
            dedup_table.read(dedup_table.version(version.number - 1))
            .selectExpr("*", "-1L AS sign", join_key_expr)
            .join(replacements_df.selectExpr(join_key_expr), "whole_key", "left_semi")
        )
        changes_df = changes_df.unionByName(retractions_df.drop("whole_key"))
    return changes_df.drop("displaces")
