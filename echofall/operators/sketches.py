"""Bounded-memory summaries of rainfall points: quantiles, sketches, hotspots and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    to_date,
    trunc,
    xxhash64,
)

from echofall.columns import CATEGORY, CELL_KEY, DBZ, POINT_KEY, RATE
from echofall.functions.geometry import to_grid_cell
from echofall.functions.reflectivity import HEAVY_RATE, WET_RATE
from echofall.operators.surface import to_rain_points, aggregate_by_sweep
from echofall.settings import RainSettings

QUANTILE_PERMILLES = (500, 900, 990, 999)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

SMALL_CELLS_PER_DEGREE = 64

# 2^15 HyperLogLog buckets: a standard error of 0.6% for at most 32 kB a day.
WET_CELL_SKETCH_BITS = 15


def compute_rate_quantiles(points: DataFrame) -> DataFrame:
    """Estimate median and tail rates of wet points per site and network-wide (null ``site_id``)."""
    fractions = [permille / 1000 for permille in QUANTILE_PERMILLES]
    quantiles = (
        points.filter(col(RATE) >= WET_RATE)
        .rollup("site_id")
        .agg(
            count("*").alias("points"),
            percentile_approx(RATE, fractions, QUANTILE_ACCURACY).alias("rates"),
        )
    )
    rate_by_permille = map_from_arrays(lit(list(QUANTILE_PERMILLES)), "rates")
    return quantiles.select(
        "*", explode(rate_by_permille).alias("permille", "rate")
    ).select("site_id", "permille", "points", "rate")


def build_daily_wet_cell_sketches(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Count wet points per day and build a mergeable HyperLogLog sketch of their fine grid cells."""
    cell_hash = xxhash64(*to_grid_cell(per_degree=SMALL_CELLS_PER_DEGREE))
    sketches = aggregate_by_sweep(
        to_rain_points(gates, settings).filter(col(RATE) >= WET_RATE),
        selected_sweeps,
        [to_date("volume_time").alias("day")],
        count("*").alias("points"),
        hll_sketch_agg(cell_hash, WET_CELL_SKETCH_BITS).alias("cells"),
    )
    return sketches.groupBy("day").agg(
        F.sum("points").alias("points"), hll_union_agg("cells").alias("cells")
    )


def estimate_wet_cells_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct wet cells per day, per month and overall by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        daily_sketches.select(inline(array(*periods)), "points", "cells")
        .groupBy("level", "period_start")
        .agg(
            F.sum("points").alias("points"),
            hll_sketch_estimate(hll_union_agg("cells")).alias("wet_cells"),
        )
    )


def find_heavy_rain_hotspots(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    min_share: float,
) -> DataFrame:
    """Return the grid cells that contain more than ``min_share`` of all heavy rain points.

    The global grid has about a million cells regardless of archive size, so one counter per cell
    already bounds memory and ``estimated_points`` is an exact count.
    """
    heavy_points = to_rain_points(gates, settings).filter(col(RATE) >= HEAVY_RATE)
    cell_counts = (
        aggregate_by_sweep(
            heavy_points, selected_sweeps, to_grid_cell(), count("*").alias("points")
        )
        .groupBy(*CELL_KEY)
        .agg(F.sum("points").alias("estimated_points"))
    )
    total = cell_counts.select(F.sum("estimated_points")).scalar()
    return cell_counts.select(
        *CELL_KEY, "estimated_points", total.alias("total_points")
    ).filter(col("estimated_points") > min_share * col("total_points"))


def stratified_sample(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` points per site and class, weighted to represent their stratum.

    Points with the smallest key hashes are selected, so the sample is independent of row order and
    task retries, and each task shuffles at most ``size`` points per stratum.
    """
    stratum_keys = ["site_id", CATEGORY]
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        "ticket", "volume_time", "ray_idx", "gate_idx"
    )
    sampled = (
        points.withColumn("ticket", xxhash64(lit(seed), *POINT_KEY))
        .withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
    )
    stratum_counts = points.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_points")
    )
    return sampled.join(stratum_counts, stratum_keys).select(
        *POINT_KEY,
        "latitude",
        "longitude",
        DBZ,
        RATE,
        CATEGORY,
        "stratum_points",
        (col("stratum_points") / least("stratum_points", lit(size))).alias("weight"),
    )
