"""Gap filling for storm cores above the reflectivity limit, working inwards from the boundary."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    inline,
    lit,
    struct,
    zeroifnull,
)

from echofall.columns import DBZ, GATE_KEY, POINT_KEY, RATE, SWEEP_KEY
from echofall.functions.arrow import get_list_offsets
from echofall.functions.numeric import is_finite
from echofall.operators.neighbours import find_adjacent_pairs, explode_neighbourhood
from echofall.operators.surface import to_rain_points, filter_to_sweeps
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

HOLES_PER_TASK = 1_000_000

_FILL_COLUMNS = [*POINT_KEY, "fill_round", "filled_rate"]


def _fill_boundary_holes(
    holes: DataFrame, known_rates: DataFrame, depth: int
) -> DataFrame:
    """Fill each hole with the mean of its neighbours' known rates, or null if there are none."""
    sources = known_rates.select(
        *SWEEP_KEY,
        col("ray_idx").alias("to_ray"),
        col("gate_idx").alias("to_gate"),
        RATE,
    )
    boundary = (
        explode_neighbourhood(holes)
        .join(sources, [*SWEEP_KEY, "to_ray", "to_gate"])
        .groupBy(*GATE_KEY)
        .agg(lit(depth).alias("fill_round"), avg(RATE).alias("filled_rate"))
    )
    return holes.join(boundary, GATE_KEY, "left")


def _fill_interior_holes(
    rays: pa.Array, gates: pa.Array, rates: pa.Array, num_rays: pa.Array
) -> pa.Array:
    """Fill interior holes breadth-first for a batch of sweeps whose boundary holes are filled."""
    pairs = find_adjacent_pairs(rays, gates, num_rays)
    source, target = np.concatenate([pairs, pairs[::-1]], axis=1)
    rate = rates.flatten().to_numpy(zero_copy_only=False, writable=True)
    depth = np.where(np.isnan(rate), 0, 1).astype(np.int32)
    while True:
        is_unfilled = depth[target] == 0
        source = source[is_unfilled]
        target = target[is_unfilled]
        has_filled_source = depth[source] > 0
        if not has_filled_source.any():
            break
        frontier, inverse = np.unique(target[has_filled_source], return_inverse=True)
        rate[frontier] = np.bincount(
            inverse, rate[source[has_filled_source]]
        ) / np.bincount(inverse)
        depth[frontier] = depth.max() + 1

    filled = pa.StructArray.from_arrays(
        [
            rays.flatten(),
            gates.flatten(),
            *(pa.array(v, mask=depth == 0) for v in (depth, rate)),
        ],
        ["ray_idx", "gate_idx", "fill_round", "filled_rate"],
    )
    return pa.ListArray.from_arrays(get_list_offsets(rays), filled)


def _fill_interior_with_udf(holes: DataFrame) -> DataFrame:
    fill_udf = arrow_udf(
        _fill_interior_holes,
        "array<struct<ray_idx: int, gate_idx: int, fill_round: int, filled_rate: double>>",
    )
    filled = fill_udf(
        "holes.ray_idx", "holes.gate_idx", "holes.filled_rate", "num_rays"
    )
    return (
        holes.groupBy(*SWEEP_KEY, "num_rays")
        .agg(collect_list(struct("ray_idx", "gate_idx", "filled_rate")).alias("holes"))
        .select(*SWEEP_KEY, inline(filled))
        .select(*_FILL_COLUMNS)
    )


def _fill_interior_with_joins(holes: DataFrame) -> DataFrame:
    frontiers = []
    while True:
        holes = materialize(holes, "hole-rim")
        frontier = holes.filter(col("fill_round").isNotNull())
        unfilled = holes.filter(col("fill_round").isNull())
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, frontiers, unfilled).select(
                *_FILL_COLUMNS
            )
        frontiers.append(frontier)
        known_rates = frontier.withColumnRenamed("filled_rate", RATE)
        holes = _fill_boundary_holes(
            unfilled.select(*GATE_KEY, "num_rays"),
            known_rates,
            depth=len(frontiers) + 1,
        )


def fill_holes(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    holes_per_task: int = HOLES_PER_TASK,
) -> DataFrame:
    """Interpolate ``filled_rate`` from neighbours for each gate above the reflectivity limit.

    ``fill_round`` is a hole's depth: 1 if adjacent to a rain point, 2 if adjacent to such a hole,
    and so on. Both columns are null if no point is reachable. The boundary is filled by one join
    with the points; later rounds use only holes. A sweep with at most ``holes_per_task`` holes is
    completed in a single task regardless of depth, while larger sweeps use one join per round.
    """
    holes = materialize(
        gates.filter(is_finite(DBZ) & (col(DBZ) > settings.max_reflectivity))
        .join(selected_sweeps, SWEEP_KEY)
        .select(*GATE_KEY, "num_rays"),
        "holes",
    )
    hole_counts = materialize(holes.groupBy(*SWEEP_KEY).count(), "holed-sweeps")
    max_hole_count = hole_counts.agg(zeroifnull(F.max("count"))).first()[0]
    partially_filled = _fill_boundary_holes(
        holes, filter_to_sweeps(to_rain_points(gates, settings), hole_counts), depth=1
    )
    if max_hole_count <= holes_per_task:
        return _fill_interior_with_udf(partially_filled)
    large_sweeps = hole_counts.filter(col("count") > holes_per_task)
    partially_filled = materialize(partially_filled, "hole-rim")
    return _fill_interior_with_udf(
        partially_filled.join(large_sweeps, SWEEP_KEY, "anti")
    ).unionByName(
        _fill_interior_with_joins(
            partially_filled.join(large_sweeps, SWEEP_KEY, "semi")
        )
    )
