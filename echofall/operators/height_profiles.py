"""Vertical profile of reflectivity (VPR) correction for beam height.

At long range even the lowest beam is high above the ground, so it overestimates rain in the
melting layer and underestimates it in the snow above. Near the radar, the same bearings and ranges
are sampled at both low and high altitude, which gives a daily estimate of this bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    to_date,
    zeroifnull,
)

from echofall.columns import DBZ, POINT_KEY, RATE, SWEEP_KEY
from echofall.functions.numeric import finite_or_default, floor_int
from echofall.operators.vertical import LAYERS_PER_KM
from echofall.settings import ZR_RELATIONS
from echofall.storage.scratch import materialize

# A point below this height is a ground reference if its dBZ indicates stratiform rain, not showers.
GROUND_KM = 1.0
MIN_BASE_DBZ, MAX_BASE_DBZ = 10.0, 35.0

MIN_PAIRS = 10
MAX_CORRECTION_DB = 10.0

_DAY_KEY = ["site_id", "volume_date"]


def compute_height_profiles(points: DataFrame, echoes: DataFrame) -> DataFrame:
    """Compute the dB ``correction`` to ground level and its pair count per site, day and layer."""
    dbz = col(DBZ)
    height = finite_or_default("height_km")
    ground_points = points.filter(
        (height < GROUND_KM) & (dbz >= MIN_BASE_DBZ) & (dbz < MAX_BASE_DBZ)
    )
    limit = lit(MAX_CORRECTION_DB)
    correction = greatest(-limit, least(limit, avg(col("base_dbz") - dbz)))
    return (
        echoes.filter(height >= GROUND_KM)
        .join(ground_points.select(*POINT_KEY, dbz.alias("base_dbz")), POINT_KEY)
        .groupBy(
            "site_id",
            to_date("volume_time").alias("volume_date"),
            floor_int(height * LAYERS_PER_KM).alias("layer"),
        )
        .agg(count("*").alias("pairs"), correction.alias("correction"))
        .filter(col("layer").isNotNull() & (col("pairs") >= MIN_PAIRS))
    )


def correct_for_height(
    points: DataFrame, selected_sweeps: DataFrame, profiles: DataFrame, relation: str
) -> DataFrame:
    """Correct rates in the selected sweeps using the highest profile layer at or below each point.

    Profiles are joined to sweeps first, so points join on their existing sweep key. This avoids
    the skew of sending a site's entire stormy day to one task.
    """
    layer_window = Window.partitionBy(*_DAY_KEY).orderBy("layer")
    layer_ranges = profiles.withColumn("next_layer", lead("layer").over(layer_window))
    sweeps = selected_sweeps.select(
        *SWEEP_KEY, to_date("volume_time").alias("volume_date")
    )
    layer_ranges = materialize(sweeps.join(layer_ranges, _DAY_KEY), "sweep-profiles")

    level = finite_or_default("height_km") * LAYERS_PER_KM
    next_layer = col("next_layer")
    join_conditions = [
        *(points[name] == layer_ranges[name] for name in SWEEP_KEY),
        (col("layer") <= level) & (next_layer.isNull() | (level < next_layer)),
    ]
    _, exponent = ZR_RELATIONS[relation]
    factor = F.pow(10.0, zeroifnull("correction") / (10 * exponent))
    return points.join(layer_ranges, join_conditions, "left").select(
        *(points[name] for name in POINT_KEY),
        col("layer").alias("profile_layer"),
        zeroifnull("pairs").alias("pairs"),
        col(RATE).alias("raw_rate"),
        (col(RATE) * factor).alias("corrected_rate"),
    )
