"""Join, union and repartitioning helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from lakemart.session import default_task_count

# Maximum Bloom filter size in 64-bit words. Stays selective up to about twenty million keys.
FILTER_WORDS = 2**21


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with one or a few rows per key.

    A dimension usually comes straight from a deduplication or aggregation on the join key. Spark
    would reuse that partitioning, which disables skew join optimisation and sends all fact rows
    for a hot key to one task. Adding the key's hash to the join keys forces a new shuffle, so
    adaptive query execution (AQE) can measure both sides. AQE then broadcasts the dimension if it
    is small, or otherwise splits skewed fact partitions across tasks. Null keys never match.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    hash_expr = f"hash({', '.join(join_keys)}) AS _route"
    joined = facts.selectExpr("*", hash_expr).join(
        dimension.selectExpr("*", hash_expr), ["_route", *join_keys], how
    )
    return joined.drop("_route")


def prefilter_by_key(rows: DataFrame, build_side: DataFrame, key: Column) -> DataFrame:
    """Keep rows whose key (including null) is in ``build_side``, allowing false positives.

    Use this to shrink a large history before shuffling it against a small incremental batch. The
    keys are broadcast as a Bloom filter, whose size is bounded regardless of key cardinality.
    """

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        bitmask = " | ".join(
            f"shiftleft(1L, int((_hash >> {offset}) & 63))" for offset in (40, 46, 52)
        )
        hashed = df.withColumn("_hash", xxhash64(key))
        return hashed.selectExpr(
            "*", f"pmod(_hash, {FILTER_WORDS}) AS _word", f"{bitmask} AS _bits"
        )

    bloom_filter = (
        with_bloom_bits(build_side)
        .groupBy(expr("_word AS _place"))
        .agg(expr("bit_or(_bits) AS _set"))
    )
    might_contain = expr("_word = _place AND (_bits & _set) = _bits")
    return (
        with_bloom_bits(rows)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_hash", "_word", "_bits")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(partial_totals: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by summing every non-key column per key."""
    combined = union_by_name(partial_totals)
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in combined.columns if name not in key
    ]
    return combined.groupBy(*key).agg(*sum_exprs)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores before a step with a high per-row cost.

    AQE sizes partitions by bytes, so it would otherwise coalesce a small input into one task.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(conf_key, None) or 0), default_task_count(spark), 2
    )
    # Spark removes a repartition identical to the preceding shuffle, then coalesces that shuffle.
    if num_partitions == int(spark.conf.get(conf_key)):
        num_partitions -= 1
    return rows.repartition(num_partitions, *key)
