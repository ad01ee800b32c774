"""Motion estimation and advection nowcasting for gridded radar rain fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)

from echofall.columns import CELL_KEY, VOLUME_KEY
from echofall.functions.reflectivity import MODERATE_RATE, WET_RATE
from echofall.functions.times import minutes_interval

GRID_KEY = [*VOLUME_KEY, *CELL_KEY]
MOTION_STEP_MINUTES = 30
MAX_SHIFT_CELLS = 3

# Cells are matched within square blocks of 2^3 cells per side.
_BLOCK_BITS = 3


def _block_index(cell: Column) -> Column:
    return shiftright(cell, _BLOCK_BITS)


def _explode_search_blocks(cell: Column) -> Column:
    return explode(
        sequence(
            _block_index(cell - MAX_SHIFT_CELLS), _block_index(cell + MAX_SHIFT_CELLS)
        )
    )


def shift_rates_in_time(
    grid: DataFrame, offset_minutes: int, output_col: str
) -> DataFrame:
    """Return cell rates as ``output_col``, with ``volume_time`` moved back by ``offset_minutes``.

    Intended for self-joins on the grid. A stored grid compresses so well that Spark underestimates
    its size, so a sort-merge join hint prevents it from being broadcast.
    """
    return grid.select(
        "site_id",
        (col("volume_time") - minutes_interval(offset_minutes)).alias("volume_time"),
        *CELL_KEY,
        col("mean_rate").alias(output_col),
    ).hint("merge")


def estimate_motion(grid: DataFrame) -> DataFrame:
    """Find the shift per volume that maximizes wet-cell overlap with the grid 30 minutes earlier.

    Each earlier cell is joined to at most four candidate blocks, rather than once for each of the
    49 shifts. Every match adds one to the overlap for the shift between the two cells.
    """
    wet_cells = grid.filter(col("mean_rate") >= MODERATE_RATE)
    y, x = col("cell_y"), col("cell_x")
    current_cells = wet_cells.withColumns(
        {"block_y": _block_index(y), "block_x": _block_index(x)}
    )
    previous_cells = (
        shift_rates_in_time(wet_cells, -MOTION_STEP_MINUTES, "earlier_rate")
        .withColumn("block_y", _explode_search_blocks(y))
        .withColumn("block_x", _explode_search_blocks(x))
        .withColumnsRenamed({"cell_y": "from_y", "cell_x": "from_x"})
    )
    shift_y = col("shift_y")
    shift_x = col("shift_x")
    squared_length = shift_y * shift_y + shift_x * shift_x
    sort_key = struct(-col("overlap"), squared_length, shift_y, shift_x)
    best_shifts = (
        current_cells.join(previous_cells, [*VOLUME_KEY, "block_y", "block_x"])
        .withColumns({"shift_y": y - col("from_y"), "shift_x": x - col("from_x")})
        .filter(greatest(F.abs(shift_y), F.abs(shift_x)) <= MAX_SHIFT_CELLS)
        .groupBy(*VOLUME_KEY, "shift_y", "shift_x")
        .agg(count("*").alias("overlap"))
        .groupBy(*VOLUME_KEY)
        .agg(min_by(struct("shift_y", "shift_x", "overlap"), sort_key).alias("best"))
        .select(*VOLUME_KEY, "best.*")
    )
    return best_shifts.join(
        wet_cells.groupBy(*VOLUME_KEY).agg(count("*").alias("wet_cells")), VOLUME_KEY
    )


def _shift_wet_cells(grid: DataFrame) -> DataFrame:
    return (
        grid.filter(col("mean_rate") >= WET_RATE)
        .join(estimate_motion(grid), VOLUME_KEY, "left")
        .select(
            *VOLUME_KEY,
            (col("cell_y") + coalesce("shift_y", lit(0))).alias("cell_y"),
            (col("cell_x") + coalesce("shift_x", lit(0))).alias("cell_x"),
            (col("volume_time") + minutes_interval(MOTION_STEP_MINUTES)).alias(
                "valid_time"
            ),
            col("mean_rate").alias("forecast_rate"),
        )
    )


def advect(grid: DataFrame) -> DataFrame:
    """Advect each volume's rain by its latest shift and add the persistence and observed rates."""
    persistence = shift_rates_in_time(grid, 0, "persistence_rate")
    observed = shift_rates_in_time(grid, MOTION_STEP_MINUTES, "observed_rate")
    return (
        _shift_wet_cells(grid)
        .join(persistence, GRID_KEY, "left")
        .join(observed, GRID_KEY, "left")
    )


def forecast_cases(grid: DataFrame) -> DataFrame:
    """Return cells also observed one step earlier, with the forecasts issued at that time.

    The rates are ``observed``, ``persistence`` and ``advection`` (0 if no rain reaches the cell).
    """
    persistence = shift_rates_in_time(grid, -MOTION_STEP_MINUTES, "persistence")
    advected = _shift_wet_cells(grid).withColumn("volume_time", col("valid_time"))
    return (
        grid.join(persistence, GRID_KEY)
        .join(advected, GRID_KEY, "left")
        .select(
            *GRID_KEY,
            col("mean_rate").alias("observed"),
            "persistence",
            zeroifnull("forecast_rate").alias("advection"),
        )
    )
