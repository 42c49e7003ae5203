"""Running totals and lagged values over groups too large for a single task.

A window function processes each group in one task. This module range-partitions the rows into
roughly equal slices instead, so a large group spans many slices. Windows are evaluated within each
slice and then combined with the carry-over from the group's preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lag, last, max_by, struct, when

from lakemart.sources.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned into slices by group key and a strict ordering within each group."""

    sliced: DataFrame
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Range-partition the rows, materializing them to keep the sampled boundaries stable."""
        partitioned = df.repartitionByRange(*keys, *order)
        materialized = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )
        return cls(
            materialized.selectExpr("*", f"struct({', '.join(keys) or 0}) AS _group"),
            order,
        )

    def with_running_totals(self, amount_exprs: Mapping[str, str]) -> Self:
        """Add an inclusive running total for each named SQL expression, which must be non-null."""
        preceding_slices = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._with_carry(
            {name: F.expr(f"sum({expr})") for name, expr in amount_exprs.items()},
            {name: F.sum(name).over(preceding_slices) for name in amount_exprs},
        )
        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_totals = {
            name: F.expr(f"sum({expr})").over(cumulative_window)
            + F.expr(f"coalesce({name}, 0)")
            for name, expr in amount_exprs.items()
        }
        return replace(self, sliced=with_carry.withColumns(running_totals))

    def with_previous(self, output_col: str, value_expr: str) -> Self:
        """Add the last non-null value of a SQL expression over the group's preceding rows, if any.

        The order must be given as plain column names, all ascending.
        """
        value = F.expr(value_expr)
        preceding_frame = Window.unboundedPreceding, -1
        with_carry = self._with_carry(
            {output_col: max_by(value, when(value.isNotNull(), struct(*self.order)))},
            {
                output_col: last(output_col, True).over(
                    _cross_slice_window().rowsBetween(*preceding_frame)
                )
            },
        )
        previous_in_slice = last(value, True).over(
            self._within_slice().rowsBetween(*preceding_frame)
        )
        previous = coalesce(previous_in_slice, output_col)
        return replace(self, sliced=with_carry.withColumn(output_col, previous))

    def rows(self) -> DataFrame:
        """Return the DataFrame with any added columns, dropping the internal ones."""
        return self.sliced.drop("_group", "_slice")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_group", "_slice").orderBy(*self.order)

    def _with_carry(
        self, slice_aggs: Mapping[str, Column], carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        carry_over = (
            self.sliced.groupBy("_group", "_slice")
            .agg(*(column.alias(name) for name, column in slice_aggs.items()))
            .withColumns(
                {**carry_exprs, "_earlier": lag("_slice").over(_cross_slice_window())}
            )
            .filter("_earlier IS NOT NULL")
            .drop("_earlier")
        )
        # Safe to broadcast: at most one group crosses each slice boundary, giving one row each.
        return self.sliced.join(broadcast(carry_over), ["_group", "_slice"], "left")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
