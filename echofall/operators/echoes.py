"""Echo classification: convective cores, ground clutter, speckle, interference and blockage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    median,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

from echofall.columns import CATEGORY, DBZ, POINT_KEY, RATE, RAY_KEY, SWEEP_KEY
from echofall.functions.numeric import finite_or_default, is_finite
from echofall.functions.reflectivity import intensity_category, linear_z, rain_rate
from echofall.operators.neighbours import explode_neighbourhood
from echofall.operators.surface import (
    to_surface_gates,
    filter_to_sweeps,
    filter_reflectivity,
    aggregate_by_sweep,
)
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

SITE_GATE_KEY = ["site_id", "ray_idx", "gate_idx"]

# An echo is convective if it reaches this dBZ or exceeds its background linear Z by this factor.
CONVECTIVE_DBZ = 40
CONVECTIVE_PEAKEDNESS = 3

# A gate is clutter if it appears in at least five volumes and is strong in at least 80% of them.
STRONG_DBZ = 35
CLUTTER_MIN_VOLUMES = 5
CLUTTER_MIN_PERCENT = 80

# A point with fewer neighbouring points than this is speckle.
MIN_NEIGHBOURS = 2

# A ray is interference if at least half of its gates, and at least five, exceed four times the
# linear Z of the adjacent rays.
INTERFERENCE_CONTRAST = 4
INTERFERENCE_MIN_GATES = 5

# Rays are compared in arcs of 2^4 consecutive rays.
_ARC_BITS = 4

BLOCKED_RATIO = 0.5


def own(column: str) -> Column:
    """Return an aggregate selecting the centre point's value in ``aggregate_neighbourhoods``."""
    return F.max(when(col("is_self"), col(column))).alias(column)


def aggregate_neighbourhoods(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each point's key and dBZ, with aggregates over the point and its neighbours."""
    return (
        explode_neighbourhood(points)
        .groupBy(*SWEEP_KEY, "to_ray", "to_gate")
        .agg(own(DBZ), *aggregates)
        .filter(col(DBZ).isNotNull())
        .withColumnsRenamed({"to_ray": "ray_idx", "to_gate": "gate_idx"})
    )


def with_rate_by_rain_type(points: DataFrame) -> DataFrame:
    """Classify each point as convective or stratiform and apply the matching Z-R relation."""
    with_background = aggregate_neighbourhoods(
        points.withColumn("z", linear_z(DBZ)), avg("z").alias("background_z")
    )
    is_convective = (col(DBZ) >= CONVECTIVE_DBZ) | (
        linear_z(DBZ) > CONVECTIVE_PEAKEDNESS * col("background_z")
    )
    convective = rain_rate(DBZ, "convective")
    stratiform = rain_rate(DBZ, "stratiform")
    rate = when(is_convective, convective).otherwise(stratiform)
    return with_background.select(
        *POINT_KEY,
        "background_z",
        when(is_convective, "convective").otherwise("stratiform").alias("relation"),
        rate.alias(RATE),
    ).withColumn(CATEGORY, intensity_category(RATE))


def build_clutter_map(gates: DataFrame, selected_sweeps: DataFrame) -> DataFrame:
    """Compute the strong-echo frequency of each gate in a site's lowest sweep and flag clutter."""
    strong_dbz = when(is_finite(DBZ) & (col(DBZ) >= STRONG_DBZ), col(DBZ))
    num_volumes = count("*")
    num_strong = count(strong_dbz)
    is_clutter = (num_volumes >= CLUTTER_MIN_VOLUMES) & (
        100 * num_strong >= CLUTTER_MIN_PERCENT * num_volumes
    )
    return (
        filter_to_sweeps(gates, selected_sweeps)
        .groupBy(*SITE_GATE_KEY)
        .agg(
            num_volumes.alias("volumes"),
            num_strong.alias("strong"),
            (num_strong / num_volumes).alias("frequency"),
            avg(strong_dbz).alias("mean_strong_dbz"),
            is_clutter.alias("is_clutter"),
        )
        .filter(col("strong") > 0)
    )


def with_echo_qc_status(points: DataFrame, clutter_map: DataFrame) -> DataFrame:
    """Add each point's QC ``verdict``: ``clutter``, ``speck`` or ``kept``.

    Neighbours are counted before any filtering. The rate and category columns are dropped.
    """
    passthrough_columns = ("latitude", "longitude", "elevation_angle", "timestamp")
    neighbour_count = (count("*") - 1).alias("neighbours")
    with_counts = aggregate_neighbourhoods(
        points, *map(own, passthrough_columns), neighbour_count
    )
    clutter = materialize(
        clutter_map.filter("is_clutter").select(*SITE_GATE_KEY, "is_clutter"), "clutter"
    )
    qc_status = (
        when(col("is_clutter"), "clutter")
        .when(col("neighbours") < MIN_NEIGHBOURS, "speck")
        .otherwise("kept")
    )
    return with_counts.join(clutter, SITE_GATE_KEY, "left").withColumn(
        "verdict", qc_status
    )


def _with_adjacent_ray_max(gates: DataFrame) -> DataFrame:
    """Return each gate's ray key and ``dbz``, with the adjacent rays' maximum as ``beside``.

    Gates at the same range are pivoted into arcs of consecutive rays, padded with the bordering
    rays. This puts neighbours in the same row and avoids a sort.
    """
    ray = col("ray_idx")
    last_ray = col("num_rays") - 1
    prev_ray_arc, next_ray_arc, wraparound_arc = (
        shiftright(adjacent, _ARC_BITS)
        for adjacent in (ray - 1, ray + 1, last_ray - ray)
    )
    arcs = (
        when(
            (ray == 0) | (ray == last_ray),
            array(prev_ray_arc, next_ray_arc, wraparound_arc),
        )
        .when(prev_ray_arc != next_ray_arc, array(prev_ray_arc, next_ray_arc))
        .otherwise(array(prev_ray_arc))
    )

    def get_ray_dbz(target_ray: Column) -> Column:
        return F.max(when(ray == target_ray, col("dbz")))

    position, values = col("place"), col("values")
    wraparound_dbz = when(ray == 0, col("last")).when(ray == last_ray, col("first"))
    adjacent_max = greatest(values[position], values[position + 2], wraparound_dbz)
    padded_offsets = range(-1, 2**_ARC_BITS + 1)
    return (
        gates.withColumn("arc", explode(arcs))
        .withColumn("start", shiftleft("arc", _ARC_BITS))
        .groupBy(*SWEEP_KEY, "num_rays", "gate_idx", "start")
        .agg(
            array(*(get_ray_dbz(col("start") + i) for i in padded_offsets)).alias(
                "values"
            ),
            get_ray_dbz(lit(0)).alias("first"),
            get_ray_dbz(last_ray).alias("last"),
        )
        .withColumn("place", explode(lit(list(range(2**_ARC_BITS)))))
        .withColumns({"ray_idx": col("start") + position, "dbz": values[position + 1]})
        .filter(col("dbz").isNotNull())
        .select(*RAY_KEY, "dbz", adjacent_max.alias("beside"))
    )


def detect_interference_rays(gates: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Return rays that are much stronger than the adjacent rays in at least half their gates."""
    ray_counts = (
        filter_reflectivity(sweeps)
        .filter(col("num_rays") >= 3)
        .select(*SWEEP_KEY, "num_rays")
    )
    # A gate without a finite value has no power, which is minus infinity in decibels.
    sweep_gates = gates.join(ray_counts, SWEEP_KEY).withColumn(
        "dbz", finite_or_default(DBZ, -math.inf)
    )
    adjacent_z = coalesce(linear_z("beside"), lit(0.0))
    is_outlier = linear_z("dbz") > INTERFERENCE_CONTRAST * adjacent_z
    outlier_count = col("outstanding")
    return (
        _with_adjacent_ray_max(sweep_gates)
        .withColumn("outstanding_dbz", when(is_outlier, col("dbz")))
        .groupBy(*RAY_KEY)
        .agg(
            count("*").alias("gates"),
            count("outstanding_dbz").alias("outstanding"),
            F.max("outstanding_dbz").alias("max_dbz"),
        )
        .filter(
            (outlier_count >= INTERFERENCE_MIN_GATES)
            & (2 * outlier_count >= col("gates"))
        )
    )


def rain_sum_aggregates() -> list[Column]:
    """Return the partial aggregates over surface gates that ``compare_bearings`` merges."""
    return [count("*").alias("gates"), F.sum(RATE).alias("rate_sum")]


def compute_rain_by_bearing(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compare each ray's long-term mean rate with the site median to flag likely beam blockage."""
    surface = to_surface_gates(gates, settings)
    return compare_bearings(
        aggregate_by_sweep(
            surface, selected_sweeps, ["site_id", "ray_idx"], *rain_sum_aggregates()
        )
    )


def compare_bearings(partial_sums: DataFrame) -> DataFrame:
    """Like ``compute_rain_by_bearing``, from ``rain_sum_aggregates`` over full or partial rays."""
    ratio = try_divide("mean_rate", "site_median")
    return (
        partial_sums.groupBy("site_id", "ray_idx")
        .agg(
            F.sum("gates").alias("gates"),
            (F.sum("rate_sum") / F.sum("gates")).alias("mean_rate"),
        )
        .withColumn(
            "site_median", median("mean_rate").over(Window.partitionBy("site_id"))
        )
        .withColumns(
            {"ratio": ratio, "blocked": coalesce(ratio < BLOCKED_RATIO, lit(False))}
        )
    )
