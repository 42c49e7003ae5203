"""Exact geospatial radius counts and nearest-neighbour distances without a cross join.

Sites are aggregated into a hierarchical spatial index, with a weight and bounding box per cell.
All origins traverse it breadth-first, using one join per level. Cells fully inside the radius are
counted immediately, and cells outside it that cannot contain the nearest site are pruned. Only
cells on the radius boundary or around the nearest site are expanded, so a city with a third of all
sites costs only a few rows per origin, and the nearest site is found at any distance.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.geo import EARTH_RADIUS_KM, unit_vector
from lakemart.operators.combine import join_dimension, spread
from lakemart.sources.scratch import materialize

AXES = ("x", "y", "z")

# Level 0 has the eight octants. Each further level divides the side length by four, down to 390 m.
# A cell ID is its parent's ID followed by two bits per axis.
LEVELS = 7
_OCTANTS = [16 * x + 4 * y + z for x in (0, 1) for y in (0, 1) for z in (0, 1)]


def aggregate_sites_within_radius(
    origins: DataFrame, sites: DataFrame, key: str, km: float
) -> DataFrame:
    """Compute ``weight_in_reach`` (total site weight within ``km``) and ``nearest_km`` per origin.

    Args:
        origins: A unique ``key``, ``lat`` and ``lng``.
        sites: ``lat``, ``lng`` and an integer ``weight``. If empty, the result is empty.
    """
    cells = materialize(_build_octree(sites))
    squared_radius = (2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2
    frontier = spread(origins.withColumns(unit_vector("lat", "lng")), key).selectExpr(
        key,
        *AXES,
        f"explode(array({', '.join(f'{octant}L' for octant in _OCTANTS)})) AS parent",
        "false AS counted",
        "0L AS reached",
    )
    for level in range(1, LEVELS + 2):
        frontier = _expand_frontier(
            frontier, cells.filter(f"level = {level}"), key, squared_radius
        )
    central_angle = "2 * asin(least(sqrt(min(nearest)) / 2, 1))"
    return frontier.groupBy(key).agg(
        F.expr("max(reached) AS weight_in_reach"),
        F.expr(f"{EARTH_RADIUS_KM} * {central_angle} AS nearest_km"),
    )


def _build_octree(sites: DataFrame) -> DataFrame:
    """Build the non-empty cells at each level, plus a leaf level of distinct site positions."""
    resolution = 4**LEVELS
    grid_exprs = {
        axis: f"least(floor(({axis} + 1) * {resolution}), {2 * resolution - 1})"
        for axis in AXES
    }
    finest_cell_id = " + ".join(
        f"shiftleft(shiftright(grid_{axis}, {2 * depth}) % 4, {6 * depth + 2 * axis_index})"
        for depth in range(LEVELS + 1)
        for axis_index, axis in enumerate(AXES)
    )
    return (
        sites.withColumns(unit_vector("lat", "lng"))
        .selectExpr(
            "*", *(f"{expr} AS grid_{axis}" for axis, expr in grid_exprs.items())
        )
        .selectExpr("weight", *AXES, f"shiftleft({finest_cell_id}, 6) AS path")
        .selectExpr("*", f"explode(sequence(1, {LEVELS + 1})) AS level")
        .groupBy(
            "level",
            F.expr(f"shiftright(path, 6 * ({LEVELS + 1} - level)) AS cell"),
            F.expr(f"if(level > {LEVELS}, struct(x, y, z), NULL) AS position"),
        )
        .agg(
            F.expr("sum(weight) AS weight"),
            *(
                F.expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in AXES
                for bound in ("min", "max")
            ),
        )
        .drop("position")
        .selectExpr("*", "shiftright(cell, 6) AS parent")
    )


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, key: str, squared_radius: float
) -> DataFrame:
    """Expand each origin's cells by one level. Distances are squared chords on the unit sphere."""

    def squared_distance_expr(delta_template: str) -> str:
        return " + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in AXES)

    origin_window = f"OVER (PARTITION BY {key})"
    return (
        join_dimension(frontier.drop("nearest"), children, "parent")
        .selectExpr(
            "*",
            f"{squared_distance_expr('greatest(min_{0} - {0}, {0} - max_{0}, 0)')} AS near",
            f"{squared_distance_expr('greatest({0} - min_{0}, max_{0} - {0})')} AS far",
        )
        .selectExpr(
            key,
            *AXES,
            "near",
            "cell AS parent",
            f"counted OR far <= {squared_radius}D AS counted",
            f"reached + sum(if(counted OR far > {squared_radius}D, 0, weight)) {origin_window} AS reached",
            f"min(far) {origin_window} AS nearest",
        )
        .filter(f"near <= nearest OR (NOT counted AND near <= {squared_radius}D)")
        .drop("near")
    )
