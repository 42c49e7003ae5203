"""Mixing sources to target weights, with a limit on how often any document is repeated.

Targets come from capped water-filling. Each source is repeated for a whole number of epochs, and
the remainder is sampled without replacement in seeded hash order. Only DataFrame operations are
used, and nothing assumes that the sources are few or of similar size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from lakemart.llm.corpus import text_or_empty, make_unique_column_name, word_count
from lakemart.operators.combine import join_dimension
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.sources.scratch import ScratchTables, materialize

# Each source's hash range is split into 2**12 buckets (``stretch``), and only the cutoff bucket is
# sorted. It is subdivided until it is small enough for one task, which does not affect the result.
STRETCH_BITS = 12
MAX_SORTED_DRAWS = 100_000

# Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``.
type Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight = when(lit(False), default)
    for name, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(name), value)
    return lambda sources: sources.withColumn("weight", weight.otherwise(default))


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights by cycling through ``pattern``, with sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = RangePartitionedRows.of(sources, [], [asc_nulls_last("source")])
        numbered = ordered.with_running_totals({"number": "1"}).rows()
        pattern_index = ((col("number") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, pattern)))[pattern_index]
        ).drop("number")

    return assign_weights


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words to avoid recounting."""
    return materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan for mixing sources. ``sources`` has one row per source.

    Null is treated as a regular source. Every row is counted, including duplicates, and rows that
    share an id (or have a null id) within a source are sampled together. A null size counts as 0.
    Sources with no words or no weight are not sampled. If the budget cannot be met, sources stop
    at their epoch cap. The result depends on ids, sizes and the seed, never on the partitioning.
    """

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weighting: Weighting,
        budget_ratio: float = 1.5,
        max_epochs: float = 2.0,
        seed: int = 0,
    ) -> Self:
        """Allocate ``budget_ratio`` times the total of :func:`compute_document_sizes` across sources."""
        if budget_ratio < 0 or max_epochs <= 0:
            raise ValueError(
                "budget_ratio must not be negative, and max_epochs must be positive"
            )
        doc_sizes = sizes.select(
            "doc_id", "source", expr("coalesce(bigint(size), 0) AS size")
        )
        with ScratchTables() as scratch:
            totals = doc_sizes.groupBy("source").agg(expr("sum(size) AS source_size"))
            weighted = scratch.store(weighting(totals))
            targets = _water_fill(weighted, budget_ratio, max_epochs).select(
                _source_key().alias("key"),
                "source",
                "source_size",
                "weight",
                "target",
                expr(
                    "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs"
                ),
            )
            candidates = doc_sizes.select(
                _source_key().alias("key"), _sampling_hash(seed).alias("draw"), "size"
            )
            cutoffs = _compute_sampling_cutoffs(candidates, targets, scratch)
            return cls(materialize(targets.join(cutoffs, "key", "left")), seed)

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add the per-source ``source_size`` and ``target`` and the per-row ``copies`` count."""
        joined, plan_col = self._joined(docs)
        source_columns = {
            field: col(plan_col)[field] for field in ("source_size", "target")
        }
        return joined.withColumns(
            {**source_columns, "copies": self._copies(col(plan_col))}
        ).drop(plan_col)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row emitted unchanged once per planned copy."""
        joined, plan_col = self._joined(docs)
        copies = array_repeat(lit(0), self._copies(col(plan_col)).cast("int"))
        return joined.withColumn(plan_col, explode(copies)).drop(plan_col)

    def _joined(self, docs: DataFrame) -> tuple[DataFrame, str]:
        plan_col = make_unique_column_name(docs, "plan")
        plans = self.sources.select(struct("*").alias(plan_col))
        return docs.join(plans, _source_key() == col(plan_col)["key"], "left"), plan_col

    def _copies(self, plan: Column) -> Column:
        is_sampled = coalesce(
            _sampling_hash(self.seed) <= plan["last_draw"], lit(False)
        )
        return coalesce(plan["whole_epochs"], lit(0)) + is_sampled.cast("long")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))


def _water_fill(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a shared water level, up to its epoch cap.

    Each iteration clamps the sources that reach their cap and redistributes the remaining budget
    among the others. The level never decreases, so the loop ends once no new source is clamped.
    """
    size = col("source_size")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    limit = size * float(max_epochs)
    level, n_clamped = 0.0, None
    while True:
        is_clamped = weight * level >= limit
        stats = sources.agg(
            count_if(is_clamped).alias("clamped"),
            count_if(weight < 0).alias("negative"),
            F.sum(size).alias("total"),
            F.sum(when(is_clamped, size).otherwise(0)).alias("clamped_size"),
            # Decimal sums are order-independent, so the level is deterministic across runs.
            F.sum(when(~is_clamped, weight.cast("decimal(38, 20)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.negative:
            raise ValueError("Weights must not be negative")
        if stats.clamped == n_clamped or not stats.open_weight:
            return sources.withColumn("target", least(weight * level, limit))
        remaining_budget = budget_ratio * stats.total - max_epochs * stats.clamped_size
        level = max(level, remaining_budget / float(stats.open_weight))
        n_clamped = stats.clamped


def _compute_sampling_cutoffs(
    candidates: DataFrame, targets: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Compute the hash cutoff (``last_draw``) for each source's fractional epoch, if it has one.

    Documents are sampled in hash order while doing so brings the source closer to its target, so
    the error is at most half a document. Per-bucket totals locate the bucket containing the cutoff.
    """
    remainders = targets.selectExpr(
        "key", "target - whole_epochs * source_size AS rest"
    )
    total_size = expr("sum(size) AS size")
    remainder = col("rest")

    def size_before(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    for shift in range(64 - STRETCH_BITS, 0, -STRETCH_BITS):
        candidates = candidates.withColumn("stretch", shiftright("draw", shift))
        cutoff_buckets = scratch.store(
            candidates.groupBy("key", "stretch")
            .agg(total_size, expr("count(*) AS draws"))
            .join(remainders, "key")
            .withColumn("rest", remainder - size_before("stretch"))
            .filter("rest > 0 AND rest <= size")
        )
        candidates = join_dimension(
            candidates, cutoff_buckets.select("key", "stretch"), ["key", "stretch"]
        )
        remainders = cutoff_buckets.select("key", "rest")
        if cutoff_buckets.filter(col("draws") > MAX_SORTED_DRAWS).isEmpty():
            break

    is_sampled = (size_before("draw") < remainder) & (
        size_before("draw") + col("size") / 2 <= remainder
    )
    previous_bucket_end = try_subtract(shiftleft("stretch", shift), lit(1))
    return (
        candidates.groupBy("key", "stretch", "draw")
        .agg(total_size)
        .join(remainders, "key")
        .withColumn(
            "reached", when(is_sampled, col("draw")).otherwise(previous_bucket_end)
        )
        .groupBy("key")
        .agg(F.max("reached").alias("last_draw"))
    )
