"""Exact quantiles without collecting a group's values in a single task.

Spark's ``median`` and ``percentile`` merge every distinct value of a group into one in-memory
buffer. This module builds a fixed-width histogram per group instead, whose size depends on the
value range rather than the row count. Only buckets containing the target ranks are subdivided,
and only the few distinct values in the final buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lakemart.operators.combine import join_dimension

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quantile_position(fraction: float) -> str:
    """Return the SQL expression for a quantile's position, for :func:`values_at_positions`."""
    return f"{fraction}D * (n - 1)"


MEDIAN = quantile_position(0.5)


def values_at_positions(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    bucket_widths: Sequence[float],
) -> DataFrame:
    """Return the values at the given positions in each group's sort order.

    Args:
        counts: The result of ``groupBy(*keys, value_col).count()``, without null values. It is
            read at every bucket level, and Spark reuses its shuffle.
        keys: The grouping columns, if any. Null is treated as a regular key value.
        value_col: The numeric column to sort by.
        positions: Maps output names to SQL expressions in terms of the group size ``n``.
            Positions are zero-based, and fractional positions are linearly interpolated.
        bucket_widths: One or more widths, from coarse to fine. They limit how much data each task
            sorts and do not affect the result.

    Returns:
        The keys, ``n`` and one double column per position.
    """
    target_ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    contains_target_rank = " OR ".join(map(_contains_rank, target_ranks))
    values = counts.selectExpr(*keys, f"double({value_col}) AS value", "count")
    bucket_exprs = [
        f"floor(value / {width}D) AS step_{level}"
        for level, width in enumerate(bucket_widths)
    ]
    # A bucket key is the group keys plus the bucket indices so far. A struct makes joins null-safe.
    bucket_keys = [
        f"struct({', '.join([*keys, *bucket_exprs[: level + 1]])})"
        for level in range(len(bucket_exprs))
    ]

    partition_clause = (
        f"PARTITION BY {', '.join(f'bucket.{key}' for key in keys)}" if keys else ""
    )
    ranked = (
        values.groupBy(expr(f"{bucket_keys[0]} AS bucket"))
        .agg(expr("sum(count) AS count"))
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY bucket {_CUMULATIVE_FRAME}) - count AS below",
            f"sum(count) OVER ({partition_clause} ORDER BY bucket {_UNBOUNDED_FRAME}) AS n",
        )
    )
    for parent_key, child_key in zip(
        bucket_keys, [*bucket_keys[1:], "value"], strict=True
    ):
        parents = ranked.filter(contains_target_rank).selectExpr(
            "bucket AS parent", "below", "n"
        )
        children = values.selectExpr(
            f"{parent_key} AS parent", f"{child_key} AS bucket", "count"
        )
        # Without grouping keys there are at most two target buckets per position, so broadcast.
        children = join_dimension(
            children, parents if keys else broadcast(parents), "parent"
        )
        if child_key != "value":
            children = children.groupBy(*parents.columns, "bucket").agg(
                expr("sum(count) AS count")
            )
        offset_in_parent = f"sum(count) OVER (PARTITION BY parent ORDER BY bucket {_CUMULATIVE_FRAME}) - count"
        ranked = children.withColumn("below", expr(f"below + {offset_in_parent}"))

    return ranked.groupBy(*(expr(f"parent.{key} AS {key}") for key in keys)).agg(
        expr("max(n) AS n"),
        *(
            expr(f"{_interpolation_expr(position)} AS {name}")
            for name, position in positions.items()
        ),
    )


def _contains_rank(rank: str) -> str:
    return f"(below <= {rank} AND {rank} < below + count)"


def _interpolation_expr(position: str) -> str:
    low = f"max(bucket) FILTER (WHERE {_contains_rank(f'floor({position})')})"
    high = f"max(bucket) FILTER (WHERE {_contains_rank(f'ceil({position})')})"
    return f"{low} + ({high} - {low}) * max(({position}) - floor({position}))"
