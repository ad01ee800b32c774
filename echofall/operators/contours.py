"""Polygonize the mosaic's intensity classes along cell edges.

Runs of same-class cells in each row are merged into connected regions of any size. Only a region's
boundary edges are collected, which is no more data than its polygon has to hold anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lag,
    last,
    lead,
    sort_array,
    struct,
    when,
)

from echofall.columns import CATEGORY, CELL_KEY
from echofall.functions.arrow import map_values
from echofall.functions.geometry import CELLS_PER_DEGREE
from echofall.functions.reflectivity import WET_RATE, intensity_category
from echofall.operators.components import connected_components
from echofall.storage.scratch import materialize

# Positions and directions are complex numbers x + iy, so a right turn multiplies by -i. Each side
# of a cell maps to its (start vertex, direction), in anticlockwise order.
_SIDES = {"south": (0, 1), "east": (1, 1j), "north": (1 + 1j, -1), "west": (1j, -1j)}


def _trace_rings(rim: list[dict]) -> list[list[list[float]]]:
    """Trace the exterior ring (anticlockwise), then holes (clockwise), as corners in degrees.

    ``rim`` lists the region's boundary cells from the south-west, with flags for boundary sides.
    """
    boundary_edges = [
        (complex(cell["cell_x"], cell["cell_y"]) + offset, direction)
        for cell in rim
        for side, (offset, direction) in _SIDES.items()
        if cell[side]
    ]
    edge_set = set(boundary_edges)
    visited = set()
    rings = []
    for position, direction in boundary_edges:
        vertices = []
        while (position, direction) not in visited:
            visited.add((position, direction))
            position += direction
            # Prefer the right turn so that rings touching at a single vertex stay separate.
            turn = next(
                turn
                for turn in (-1j, 1, 1j)
                if (position, direction * turn) in edge_set
            )
            direction *= turn
            if turn != 1:
                vertices.append(
                    [position.real / CELLS_PER_DEGREE, position.imag / CELLS_PER_DEGREE]
                )
        if vertices:
            rings.append([*vertices, vertices[0]])
    return rings


def _with_boundary_flags(cells: DataFrame) -> DataFrame:
    """Flag class boundary sides and add ``run`` and ``run_below``, each keyed by its first cell."""
    row_window = Window.partitionBy("slot_start", CATEGORY, "cell_y").orderBy("cell_x")
    column_window = Window.partitionBy("slot_start", CATEGORY, "cell_x").orderBy(
        "cell_y"
    )

    def is_boundary(axis: str, offset: int, window: WindowSpec) -> Column:
        return ~lead(axis, offset).over(window).eqNullSafe(col(axis) + offset)

    run_start = last(
        when(col("west"), struct("slot_start", *CELL_KEY)), ignorenulls=True
    )
    return (
        cells.withColumns(
            {
                "west": is_boundary("cell_x", -1, row_window),
                "east": is_boundary("cell_x", 1, row_window),
            }
        )
        .withColumn("run", run_start.over(row_window))
        .withColumns(
            {
                "south": is_boundary("cell_y", -1, column_window),
                "north": is_boundary("cell_y", 1, column_window),
                "run_below": lag("run").over(column_window),
            }
        )
    )


def build_class_outlines(mosaic: DataFrame) -> DataFrame:
    """Build one polygon per slot, wet intensity class and connected region of that class.

    ``cell_y`` and ``cell_x`` identify a region by its first cell, and ``rings`` holds GeoJSON
    polygon coordinates. The polygons of a slot cover its wet cells exactly and never overlap. As in
    the mosaic, longitudes are not wrapped, so regions are not split at the antimeridian.
    """
    wet_cells = (
        mosaic.filter(col("rate") >= WET_RATE)
        .select("slot_start", *CELL_KEY, "rate")
        .dropna()
    )
    classified = wet_cells.withColumn(CATEGORY, intensity_category("rate"))
    cells = materialize(_with_boundary_flags(classified), "cells")
    adjacent_runs = (
        cells.filter(~col("south")).select("run", "run_below").toDF("a", "b")
    )
    components = connected_components(adjacent_runs).withColumnRenamed("node", "run")
    boundary_cells = collect_list(when(greatest(*_SIDES), struct(*CELL_KEY, *_SIDES)))
    rings = map_values(_trace_rings, sort_array("rim"), "array<array<array<double>>>")
    return (
        cells.join(components, "run", "left")
        .groupBy(coalesce("component", "run").alias("area"), CATEGORY)
        .agg(
            count("*").alias("cells"),
            F.max("rate").alias("max_rate"),
            boundary_cells.alias("rim"),
        )
        .select(
            "area.*",
            CATEGORY,
            col("cells").cast("int"),
            "max_rate",
            rings.alias("rings"),
        )
    )
