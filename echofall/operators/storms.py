"""Label storm cells (connected components of heavy rain) and track them across scans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from echofall.columns import POINT_KEY, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.arrow import get_list_offsets
from echofall.functions.reflectivity import HEAVY_RATE
from echofall.functions.times import minutes_interval
from echofall.operators.components import connected_components, lowest_connected
from echofall.operators.neighbours import find_adjacent_pairs, explode_neighbourhood
from echofall.operators.ordering import with_next_volume_time
from echofall.operators.statistics import rate_summary_aggregates
from echofall.storage.scratch import materialize

STORM_CELL_KEY = [*VOLUME_KEY, "first_ray", "first_gate"]

# Tile side length in rays and gates. Each tile is labelled in one task; most sweeps fit in a tile.
TILE_SIZE = 1024

MAX_TRACK_STEP_MINUTES = 15


def _find_cell_roots(rays: pa.Array, gates: pa.Array, num_rays: pa.Array) -> pa.Array:
    """For each point in the sorted lists, return the list index of its cell's root (first point)."""
    offsets = get_list_offsets(rays)
    roots = lowest_connected(offsets[-1], find_adjacent_pairs(rays, gates, num_rays))
    local_roots = roots - offsets[:-1].repeat(np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, local_roots.astype(np.int32))


def _tile_key(ray: Column, gate: Column, tile_size: int) -> Column:
    return struct(
        floor(ray / tile_size).alias("rays"), floor(gate / tile_size).alias("gates")
    )


def _find_overlapping_cells(shifted_points: DataFrame, points: DataFrame) -> DataFrame:
    """Return distinct pairs of a shifted cell ``a`` and a cell ``b`` that share a point key."""
    source = shifted_points.select(*POINT_KEY, col("node").alias("a"))
    target = points.select(*POINT_KEY, col("node").alias("b"))
    return source.join(target.hint("merge"), POINT_KEY).select("a", "b").distinct()


def _merge_cells_across_tiles(labelled_points: DataFrame, tile_size: int) -> DataFrame:
    """Merge cell fragments across tile borders, relabelling them with the lowest fragment key."""
    node_points = labelled_points.withColumn("node", struct(*STORM_CELL_KEY))
    ray, gate = col("ray_idx"), col("gate_idx")
    border_points = node_points.filter(
        pmod(ray, tile_size).isin(0, tile_size - 1)
        | pmod(gate, tile_size).isin(0, tile_size - 1)
        | (ray == col("num_rays") - 1)
    )
    cross_tile_neighbours = (
        explode_neighbourhood(border_points)
        .filter(_tile_key(col("to_ray"), col("to_gate"), tile_size) > col("tile"))
        .withColumns({"ray_idx": col("to_ray"), "gate_idx": col("to_gate")})
    )
    edges = _find_overlapping_cells(cross_tile_neighbours, border_points)
    cell_key = coalesce("component", "node")
    return node_points.join(connected_components(edges), "node", "left").withColumns(
        {"first_ray": cell_key["first_ray"], "first_gate": cell_key["first_gate"]}
    )


def label_storm_cells(points: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return heavy rain points labelled with their storm cell's ``first_ray`` and ``first_gate``.

    Points are labelled per tile, which takes one shuffle regardless of cell size. Cell fragments
    are merged afterwards only if a sweep spans multiple tiles.
    """
    point_columns = ["ray_idx", "gate_idx", RATE, "latitude", "longitude"]
    tile = _tile_key(col("ray_idx"), col("gate_idx"), tile_size)
    find_roots_udf = arrow_udf(_find_cell_roots, "array<int>")
    root_point = get("points", get("firsts", col("position")))
    labelled_points = materialize(
        points.filter(col(RATE) >= HEAVY_RATE)
        .groupBy(*SWEEP_KEY, "num_rays", tile.alias("tile"))
        .agg(sort_array(collect_list(struct(*point_columns))).alias("points"))
        .withColumn(
            "firsts", find_roots_udf("points.ray_idx", "points.gate_idx", "num_rays")
        )
        .select("*", posexplode("points").alias("position", "point"))
        .select(
            *VOLUME_KEY,
            "num_rays",
            "tile",
            root_point["ray_idx"].alias("first_ray"),
            root_point["gate_idx"].alias("first_gate"),
            "point.*",
        ),
        "storm-points",
    )
    if not labelled_points.filter(
        (col("tile.rays") != 0) | (col("tile.gates") != 0)
    ).isEmpty():
        labelled_points = _merge_cells_across_tiles(labelled_points, tile_size)
    return labelled_points.select(*STORM_CELL_KEY, *point_columns)


def summarize_storm_cells(labelled_points: DataFrame) -> DataFrame:
    """Return each storm cell's point count, rate statistics and rate-weighted centroid."""
    return labelled_points.groupBy(*STORM_CELL_KEY).agg(
        *rate_summary_aggregates(),
        *(
            (F.sum(col(axis) * col(RATE)) / F.sum(RATE)).alias(f"centre_{axis}")
            for axis in ("latitude", "longitude")
        ),
    )


def _link_cells_to_next_scan(
    node_points: DataFrame, selected_sweeps: DataFrame
) -> DataFrame:
    """Return edges from cell ``a`` to cell ``b`` in the site's next scan where they share a gate."""
    within_max_gap = col("next_time") <= col("volume_time") + minutes_interval(
        MAX_TRACK_STEP_MINUTES
    )
    successors = (
        with_next_volume_time(selected_sweeps)
        .filter(within_max_gap)
        .hint("shuffle_hash")
    )
    shifted_points = node_points.join(successors, VOLUME_KEY).withColumn(
        "volume_time", col("next_time")
    )
    return _find_overlapping_cells(shifted_points, node_points)


def track_storms(labelled_points: DataFrame, selected_sweeps: DataFrame) -> DataFrame:
    """Return one row per track of cells overlapping across scans, including splits and mergers."""
    node_points = labelled_points.withColumn("node", struct(*STORM_CELL_KEY))
    edges = materialize(
        _link_cells_to_next_scan(node_points, selected_sweeps), "storm-links"
    )
    degrees = (
        edges.select(posexplode(array("a", "b")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(col("end") == 0).alias("later_cells"),
            count_if(col("end") == 1).alias("earlier_cells"),
        )
    )
    tracks = (
        node_points.groupBy("node")
        .agg(*rate_summary_aggregates())
        .join(connected_components(edges).hint("merge"), "node", "left")
        .join(degrees.hint("merge"), "node", "left")
        .groupBy(coalesce("component", "node").alias("first_cell"))
        .agg(
            F.max("node.volume_time").alias("end_time"),
            count("*").alias("cells"),
            F.sum("points").alias("points"),
            F.max("max_rate").alias("max_rate"),
            count_if(col("later_cells") > 1).alias("splits"),
            count_if(col("earlier_cells") > 1).alias("mergers"),
        )
    )
    return tracks.select("first_cell.*", *tracks.columns[1:]).withColumnRenamed(
        "volume_time", "start_time"
    )
