"""Gate adjacency in a sweep: ray and gate indices differ by at most one, and rays wrap around."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when


def explode_neighbourhood(gates: DataFrame) -> DataFrame:
    """Explode each gate into a row per position (``to_ray``, ``to_gate``) in its 3x3 neighbourhood.

    ``is_self`` marks the gate's own position. Grouping by position then collects each gate and its
    neighbours without a join, in groups of at most 12 rows. Requires a ``num_rays`` column.
    """
    ray = col("ray_idx")
    gate = col("gate_idx")
    last_ray = col("num_rays") - 1
    nearby_rays = [ray - 1, ray, ray + 1]
    wraps_around = ((ray == 0) | (ray == last_ray)) & (F.abs(last_ray) > 1)
    rays = when(wraps_around, array(*nearby_rays, last_ray - ray)).otherwise(
        array(*nearby_rays)
    )
    return (
        gates.withColumn("to_ray", explode(rays))
        .withColumn("to_gate", explode(array(gate - 1, gate, gate + 1)))
        .withColumn("is_self", (col("to_ray") == ray) & (col("to_gate") == gate))
    )


def find_adjacent_pairs(
    rays: pa.Array, gates: pa.Array, num_rays: pa.Array
) -> np.ndarray:
    """Find adjacent gates within a task, given one list of distinct gates per sweep.

    Returns a 2 x N array of indices into the flattened lists, with each adjacent pair listed once.
    """
    sweep_idx = np.repeat(np.arange(len(rays)), rays.value_lengths().to_numpy())
    ray, gate = (lists.flatten().to_numpy().astype(np.int64) for lists in (rays, gates))
    positions = pd.MultiIndex.from_arrays([sweep_idx, ray, gate])

    all_indices = np.arange(len(ray))
    wrap_indices = all_indices[
        (ray == num_rays.to_numpy()[sweep_idx] - 1) & (np.abs(ray) > 1)
    ]
    lookups = [(all_indices, ray, 1)]
    for offset in (-1, 0, 1):
        lookups += [
            (all_indices, ray + 1, offset),
            (wrap_indices, np.zeros_like(wrap_indices), offset),
        ]

    pairs = []
    for source, to_ray, offset in lookups:
        lookup_keys = pd.MultiIndex.from_arrays(
            [sweep_idx[source], to_ray, gate[source] + offset]
        )
        target = positions.get_indexer(lookup_keys)
        pairs.append(np.stack([source, target])[:, target >= 0])
    return np.concatenate(pairs, axis=1)
