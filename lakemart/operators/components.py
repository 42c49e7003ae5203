"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic rather than linear in path length, the edge count never grows, and no step collects
a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.operators.combine import join_dimension
from lakemart.sources.scratch import ScratchTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its smallest node, which is omitted from the ``node`` column.
    Each iteration's edges are deleted from scratch storage once the next iteration is written.
    """
    src_col, dst_col = edges.columns
    current_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    scratch, previous = ScratchTables(), current_edges
    while True:
        contracted = scratch.store(_small_star(_large_star(current_edges)))
        scratch.release(previous)
        current_edges = contracted.drop("moved")
        previous = contracted
        if contracted.filter("moved").isEmpty():
            return current_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        join_dimension(edges, _min_neighbours(edges), "high")
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(expr("any(moved) AS moved"))
    )
