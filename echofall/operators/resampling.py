"""Resample radar data to coarser sweeps, grid cells, the network mosaic and web tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
)

from echofall.columns import CELL_KEY, DBZ, RATE, SWEEP_KEY
from echofall.functions.geometry import (
    MERCATOR_MAX_LATITUDE,
    to_grid_cell,
    to_mercator_tile,
)
from echofall.functions.numeric import finite_or_default, floor_int, is_finite
from echofall.functions.reflectivity import WET_RATE, linear_z
from echofall.functions.times import floor_time
from echofall.operators.surface import (
    to_rain_points,
    to_surface_gates,
    filter_reflectivity,
    aggregate_by_sweep,
)
from echofall.settings import RainSettings

# The mosaic has one map per time slot.
SLOT_MINUTES = 10
SLOTS_PER_HOUR = 60 // SLOT_MINUTES


def downsample_sweeps(
    gates: DataFrame, sweeps: DataFrame, max_range_km: float, block_size: int
) -> DataFrame:
    """Average reflectivity over blocks of rays and gates, in linear Z since dBZ is logarithmic."""
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    dbz = finite_or_default(DBZ)
    block_keys = [
        floor_int(col(f"{axis}_idx") / block_size).alias(f"{axis}_block")
        for axis in ("ray", "gate")
    ]
    return aggregate_by_sweep(
        gates.filter(is_finite("range_km") & (col("range_km") <= max_range_km)),
        filter_reflectivity(sweeps),
        [*SWEEP_KEY, *block_keys],
        count("*").alias("gates"),
        count(dbz).alias("valid_gates"),
        avg(linear_z(dbz)).alias("mean_z"),
        F.max(dbz).alias("max_dbz"),
    )


def grid_volumes(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Aggregate each volume's surface gates by grid cell."""
    return aggregate_by_sweep(
        to_surface_gates(gates, settings),
        selected_sweeps,
        [*SWEEP_KEY, *to_grid_cell()],
        count("*").alias("gates"),
        count_if(col(RATE) >= WET_RATE).alias("wet_gates"),
        avg(RATE).alias("mean_rate"),
        F.max(RATE).alias("max_rate"),
    ).drop("sweep_number")


def select_latest_per_slot(grid: DataFrame) -> DataFrame:
    """Return the rows of each site's latest volume per time slot, adding ``slot_start``."""
    with_slot = grid.withColumn("slot_start", floor_time("volume_time", SLOT_MINUTES))
    latest_time = F.max("volume_time").over(Window.partitionBy("site_id", "slot_start"))
    return (
        with_slot.withColumn("latest", latest_time)
        .filter("volume_time = latest")
        .drop("latest")
    )


def build_mosaic(grid: DataFrame) -> DataFrame:
    """Combine each site's latest volume into a gate-weighted mean rate per time slot and cell."""
    return (
        select_latest_per_slot(grid)
        .groupBy("slot_start", *CELL_KEY)
        .agg(
            count("*").alias("sites"),
            (F.sum(col("mean_rate") * col("gates")) / F.sum("gates")).alias("rate"),
            F.max("max_rate").alias("max_rate"),
            min_by("site_id", struct(-col("gates"), "site_id")).alias("main_site"),
        )
    )


def build_tile_pyramid(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    min_zoom: int,
    max_zoom: int,
) -> DataFrame:
    """Aggregate wet points by hour and web tile, rolling up lower zoom levels from ``max_zoom``."""
    is_wet_and_in_bounds = (col(RATE) >= WET_RATE) & (
        F.abs("latitude") <= MERCATOR_MAX_LATITUDE
    )
    points = to_rain_points(gates, settings).filter(is_wet_and_in_bounds)
    max_zoom_tiles = aggregate_by_sweep(
        points.withColumn("hour_start", floor_time("volume_time", 60)),
        selected_sweeps,
        ["hour_start", *to_mercator_tile("latitude", "longitude", max_zoom)],
        count("*").alias("points"),
        F.sum(RATE).alias("sum"),
        F.max(RATE).alias("max"),
    )
    zoom_delta = max_zoom - col("zoom")
    parent_tile_keys = [
        call_function("shiftright", col(axis), zoom_delta).alias(axis)
        for axis in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_tiles.withColumn(
            "zoom", explode(lit(list(range(min_zoom, max_zoom + 1))))
        )
        .groupBy("hour_start", "zoom", *parent_tile_keys)
        .agg(
            F.sum("points").alias("points"),
            (F.sum("sum") / F.sum("points")).alias("mean_rate"),
            F.max("max").alias("max_rate"),
        )
    )
