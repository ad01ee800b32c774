"""Multi-elevation products. A vertical column is one volume's echoes at one ray and gate index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from echofall.columns import DBZ, POINT_KEY, VOLUME_KEY
from echofall.functions.numeric import floor_int, is_finite
from echofall.functions.reflectivity import is_in_dbz_range, linear_z
from echofall.operators.surface import (
    filter_to_sweeps,
    filter_reflectivity,
    aggregate_by_sweep,
)
from echofall.settings import RainSettings

ECHO_TOP_DBZ = 18

# Liquid water content, M = 0.00344 * Z^(4/7) in g/m^3, which is kg/m^2 per kilometre of height.
LIQUID_FACTOR = 0.00344
LIQUID_EXPONENT = 4 / 7

LAYERS_PER_KM = 2
DBZ_BIN_WIDTH = 5


def _filter_valid_echoes(gates: DataFrame, settings: RainSettings) -> DataFrame:
    return gates.filter(is_in_dbz_range(DBZ, settings) & is_finite("height_km"))


def select_volume_echoes(
    gates: DataFrame, sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Return gates with a finite height and in-range dBZ from all reflectivity sweeps."""
    return filter_to_sweeps(
        _filter_valid_echoes(gates, settings), filter_reflectivity(sweeps)
    )


def _ascending_height_window() -> WindowSpec:
    return Window.partitionBy(*POINT_KEY).orderBy("height_km", "sweep_number")


def summarize_vertical_columns(echoes: DataFrame) -> DataFrame:
    """Compute maximum dBZ, echo top and vertically integrated liquid (VIL) per vertical column."""
    height, z = col("height_km"), col("z")
    mean_z = (z + lag(z).over(_ascending_height_window())) / 2
    thickness = height - lag(height).over(_ascending_height_window())
    unbounded_window = _ascending_height_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    layers = echoes.withColumn("z", linear_z(DBZ)).withColumns(
        {
            "liquid": LIQUID_FACTOR * F.pow(mean_z, LIQUID_EXPONENT) * thickness,
            "is_strongest": col(DBZ) == F.max(DBZ).over(unbounded_window),
        }
    )
    return layers.groupBy(*POINT_KEY).agg(
        count("*").alias("echoes"),
        F.max(DBZ).alias("max_dbz"),
        F.min(when(col("is_strongest"), height)).alias("max_height_km"),
        F.max(when(col(DBZ) >= ECHO_TOP_DBZ, height)).alias("echo_top_km"),
        coalesce(F.sum("liquid"), lit(0.0)).alias("vil_kg_m2"),
    )


def interpolate_to_levels(echoes: DataFrame, levels_km: Sequence[int]) -> DataFrame:
    """Interpolate linear reflectivity to fixed heights from the nearest echoes below and above."""
    height = col("height_km")
    echo = struct("sweep_number", "height_km", DBZ)
    # Deduplicate by height first, so the lowest sweep number is used for both interpolation bounds.
    is_duplicate_height = height.eqNullSafe(
        lag(height).over(_ascending_height_window())
    )
    layers = (
        echoes.withColumn("repeats_height", is_duplicate_height)
        .filter(~col("repeats_height"))
        .select(
            *POINT_KEY,
            echo.alias("below"),
            lead(echo).over(_ascending_height_window()).alias("above"),
        )
    )
    level = col("level_km")
    below = col("below")
    above = col("above")
    weight = (level - below["height_km"]) / (above["height_km"] - below["height_km"])
    z_below = linear_z(below[DBZ])
    z_above = linear_z(above[DBZ])
    return (
        layers.withColumn("level_km", explode(lit(list(levels_km))))
        .filter((below["height_km"] <= level) & (level < above["height_km"]))
        .select(
            *VOLUME_KEY,
            "level_km",
            "ray_idx",
            "gate_idx",
            below["sweep_number"].alias("sweep_below"),
            above["sweep_number"].alias("sweep_above"),
            (z_below + weight * (z_above - z_below)).alias("z_linear"),
        )
    )


def compute_frequency_by_height(
    gates: DataFrame, sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compute a reflectivity histogram and cumulative distribution per site and height layer."""
    bins = [
        floor_int(col("height_km") * LAYERS_PER_KM).alias("layer"),
        (DBZ_BIN_WIDTH * floor_int(col(DBZ) / DBZ_BIN_WIDTH)).alias("dbz_bin"),
    ]
    counts = aggregate_by_sweep(
        _filter_valid_echoes(gates, settings),
        filter_reflectivity(sweeps),
        ["site_id", *bins],
        count("*").alias("echoes"),
    )
    layer_window = Window.partitionBy("site_id", "layer")
    total = F.sum("echoes").over(layer_window)
    return (
        counts.groupBy("site_id", "layer", "dbz_bin")
        .agg(F.sum("echoes").alias("echoes"))
        .withColumns(
            {
                "share": col("echoes") / total,
                "cumulative_share": F.sum("echoes").over(
                    layer_window.orderBy("dbz_bin")
                )
                / total,
            }
        )
    )
