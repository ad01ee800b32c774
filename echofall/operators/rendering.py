"""Render each sweep's rainfall as a square, north-up raster centred on the radar."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, isnull, lit, shiftleft

from echofall.columns import CATEGORY, SWEEP_KEY, VOLUME_KEY
from echofall.functions.arrow import split_batches_by_marker
from echofall.functions.reflectivity import INTENSITY_CLASSES
from echofall.operators.partitioning import get_shuffle_partitions

# Pixel values are indices into this list.
PIXEL_CLASSES = ["None", *INTENSITY_CLASSES]

_GATE_BITS = 32
_BEYOND_RANGE = -1


def _map_pixels_to_gates(
    num_rays: int, num_gates: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted gate keys visible for a sweep shape, and each pixel's index into them."""
    offsets = np.arange(size) - (size - 1) / 2
    east, north = np.meshgrid(offsets, -offsets)
    range_fraction = np.hypot(east, north) / (size / 2)
    azimuth_octants = np.arctan2(east, north) * 4 / np.pi
    # Only pixels on an axis or diagonal can lie midway between two rays, so these must be exact.
    on_octant_boundary = (np.abs(east) == np.abs(north)) | (east * north == 0)
    azimuth_octants = np.where(
        on_octant_boundary, np.rint(azimuth_octants), azimuth_octants
    )
    ray_indices = (
        np.floor(azimuth_octants * num_rays / 8 + 0.5).astype(np.int64) % num_rays
    )
    gate_indices = np.floor(range_fraction * (num_gates - 1) + 0.5).astype(np.int64)
    gate_keys = np.where(
        range_fraction <= 1, (ray_indices << _GATE_BITS) + gate_indices, _BEYOND_RANGE
    )
    return np.unique(gate_keys.ravel(), return_inverse=True)


def _render_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    get_pixel_mapping = lru_cache(maxsize=32)(_map_pixels_to_gates)
    for shape, sweep_batches in split_batches_by_marker(batches, "shape"):
        gate_keys, pixel_to_gate = get_pixel_mapping(*shape, size)
        classes = np.zeros(len(gate_keys), np.uint8)
        for batch in sweep_batches:
            batch_keys = batch["gate"].to_numpy()
            indices = np.minimum(
                np.searchsorted(gate_keys, batch_keys), len(gate_keys) - 1
            )
            is_visible = gate_keys[indices] == batch_keys
            classes[indices[is_visible]] = batch["class"].to_numpy()[is_visible]
        pixels = pa.array([classes[pixel_to_gate].tobytes()])
        yield batch.select(VOLUME_KEY).slice(0, 1).append_column("pixels", pixels)


def render_sweeps(sweeps: DataFrame, points: DataFrame, size: int) -> DataFrame:
    """Return each sweep's volume key and ``pixels``, one byte each, row-major from the top left.

    A pixel takes the class of the point at its nearest ray and gate, or ``None`` if there is no
    such point or it is out of range. All points must belong to ``sweeps``. Points are streamed in
    batches, so task memory is bounded by the image size rather than the points per sweep.
    """
    ray_idx = col("ray_idx").cast("bigint")
    gate_idx = col("gate_idx")
    point_rows = points.filter((ray_idx >= 0) & (gate_idx >= 0)).select(
        *SWEEP_KEY,
        (shiftleft(ray_idx, _GATE_BITS) + gate_idx).alias("gate"),
        (array_position(lit(PIXEL_CLASSES), col(CATEGORY)) - 1).alias("class"),
    )
    marker_rows = sweeps.select(
        *SWEEP_KEY,
        lit(_BEYOND_RANGE).alias("gate"),
        lit(0).alias("class"),
        array("num_rays", "num_gates").alias("shape"),
    )
    schema = "site_id string, volume_time timestamp_ntz, pixels binary"
    return (
        marker_rows.unionByName(point_rows, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(sweeps.sparkSession), *SWEEP_KEY)
        .sortWithinPartitions(*SWEEP_KEY, isnull("shape"))
        .mapInArrow(partial(_render_batches, size=size), schema)
    )
