"""Exact statistics and rankings of rainfall points.

Per-volume results group by the full sweep key. Each volume has one selected sweep, so the groups
are the same, and this avoids a second shuffle when a join has already shuffled the gates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    hour,
    inline,
    lit,
    log1p,
    median,
    pmod,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from echofall.columns import CATEGORY, DBZ, POINT_KEY, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.numeric import is_finite, round_aggregate
from echofall.functions.reflectivity import (
    HEAVY_RATE,
    WET_RATE,
    intensity_category,
    rain_rate,
)
from echofall.operators.ordering import assign_global_row_numbers
from echofall.operators.sites import with_site_settings
from echofall.operators.surface import (
    to_rain_points,
    to_surface_gates,
    aggregate_by_sweep,
)
from echofall.settings import DEFAULT_RELATION, ZR_RELATIONS, RainSettings
from echofall.storage.scratch import materialize

SUMMARY_DECIMALS = 3

# A millimetre per hour on a square kilometre is 1/3.6 cubic metres per second.
_MM_KM2_PER_HOUR_IN_M3_PER_SECOND = 3.6

# The median search first bins by log(1 + rate), giving about 6,000 bins up to 400 mm/h.
_BINS_PER_LOG_RATE = 1000


def heaviest_first_order() -> list[Column]:
    """Return the export order for a volume's points: descending rate, ties by ray and gate."""
    return [desc(RATE), asc("ray_idx"), asc("gate_idx")]


def rate_summary_aggregates() -> list[Column]:
    """Return the ``points``, ``mean_rate`` and ``max_rate`` aggregate expressions."""
    return [
        count("*").alias("points"),
        avg(RATE).alias("mean_rate"),
        F.max(RATE).alias("max_rate"),
    ]


def summarize_categories(rainfall: DataFrame) -> DataFrame:
    """Compute the count and rounded rate, dBZ and altitude statistics per volume and class."""
    statistics = [
        round_aggregate(agg_func(column), SUMMARY_DECIMALS).alias(f"{column}_{name}")
        for column in (RATE, DBZ, "altitude")
        for name, agg_func in (("mean", avg), ("min", F.min), ("max", F.max))
    ]
    return (
        rainfall.groupBy(*SWEEP_KEY, CATEGORY)
        .agg(count("*").alias(f"{RATE}_count"), *statistics)
        .drop("sweep_number")
    )


def build_volume_report(
    sweeps: DataFrame, selected_sweeps: DataFrame, rainfall: DataFrame
) -> DataFrame:
    """Return one row per volume in ``sweeps`` with its status, selected sweep and value ranges."""
    statistics = rainfall.groupBy(*SWEEP_KEY).agg(
        count("*").alias("points"),
        F.min(DBZ).alias("min_dbz"),
        F.max(DBZ).alias("max_dbz"),
        F.min("altitude").alias("min_altitude"),
        F.max("altitude").alias("max_altitude"),
        F.min(RATE).alias("min_rate"),
        F.max(RATE).alias("max_rate"),
        avg(RATE).alias("mean_rate"),
        median(RATE).alias("median_rate"),
    )
    status = (
        when(col("sweep_number").isNull(), "no_reflectivity")
        .when(col("points").isNull(), "no_valid_data")
        .otherwise("ok")
    )
    return (
        sweeps.select(*VOLUME_KEY)
        .distinct()
        .join(selected_sweeps.select(*SWEEP_KEY, "elevation_angle"), VOLUME_KEY, "left")
        .join(statistics, SWEEP_KEY, "left")
        .select(
            *VOLUME_KEY,
            status.alias("status"),
            col("sweep_number").alias("selected_sweep"),
            "elevation_angle",
            coalesce("points", lit(0)).alias("total_points"),
            *statistics.drop(*SWEEP_KEY, "points").columns,
        )
    )


def compute_class_distribution(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Count each volume's points by class, with percentages and frequency ranks."""
    points = to_rain_points(gates, settings)
    group_keys = [*SWEEP_KEY, CATEGORY]
    return rank_classes(
        aggregate_by_sweep(
            points, selected_sweeps, group_keys, count("*").alias("points")
        )
    )


def rank_classes(class_counts: DataFrame) -> DataFrame:
    """Compute each class's percentage and rank in its volume from per-sweep ``points`` counts."""
    volume_window = Window.partitionBy(*SWEEP_KEY)
    return class_counts.select(
        *VOLUME_KEY,
        CATEGORY,
        "points",
        (100.0 * col("points") / F.sum("points").over(volume_window)).alias("percent"),
        row_number()
        .over(volume_window.orderBy(desc("points"), CATEGORY))
        .alias("place"),
    )


def select_daily_heaviest_points(points: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` points by rate per site and day. Tasks shuffle only their local top N."""
    daily_window = Window.partitionBy("site_id", "volume_date")
    rank = row_number().over(
        daily_window.orderBy(desc(RATE), "volume_time", "ray_idx", "gate_idx")
    )
    return (
        points.withColumn("volume_date", to_date("volume_time"))
        .select(
            "site_id",
            "volume_date",
            rank.alias("place"),
            "volume_time",
            "ray_idx",
            "gate_idx",
            "latitude",
            "longitude",
            DBZ,
            RATE,
        )
        .filter(col("place") <= top_n)
    )


def rank_points(points: DataFrame) -> DataFrame:
    """Rank all points by descending rate and add the fraction of points at or above each rate."""
    sort_order = [desc(RATE), *POINT_KEY]
    ranked, total = assign_global_row_numbers(
        points.select(*POINT_KEY, RATE), sort_order, "place"
    )
    exceedance = ranked.groupBy(RATE).agg((F.max("place") / total).alias("exceedance"))
    # Materialize so that the size is known and Spark can split skewed rate partitions in this join.
    return ranked.join(materialize(exceedance, "exceedance"), RATE).select(
        "place", *POINT_KEY, RATE, "exceedance"
    )


def _compute_median_rates(rate_counts: DataFrame) -> DataFrame:
    """Compute the exact ``median_rate`` per ``group`` from ``points`` counts per distinct rate.

    A running total over a group's bins locates the one or two that contain the median, and only
    those are sorted. No task receives all the values of a site or of the whole network.
    """
    binned = rate_counts.withColumn("bin", floor(log1p(RATE) * _BINS_PER_LOG_RATE))
    group_window = Window.partitionBy("group")
    median_rank = (F.sum("points").over(group_window) + 1) / 2
    contains_median = (col("before") < ceil("middle")) & (
        floor("middle") <= col("before") + col("points")
    )
    median_bins = (
        binned.groupBy("group", "bin")
        .agg(F.sum("points").alias("points"))
        .withColumn("middle", median_rank)
        .withColumn(
            "before", F.sum("points").over(group_window.orderBy("bin")) - col("points")
        )
        .filter(contains_median)
        .drop("points")
    )
    bin_running_total = F.sum("points").over(
        Window.partitionBy("group", "bin").orderBy(RATE)
    )
    return (
        binned.join(median_bins.hint("shuffle_hash"), ["group", "bin"])
        .withColumn("before", col("before") + bin_running_total - col("points"))
        .filter(contains_median)
        .groupBy("group")
        .agg(avg(RATE).alias("median_rate"))
    )


def compute_statistics_by_level(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compute exact rain statistics, including the median, at site-month, site and network level.

    Points are scanned once and pre-aggregated to counts per distinct rate, reused at every level.
    """
    monthly_counts = aggregate_by_sweep(
        to_rain_points(gates, settings),
        selected_sweeps,
        ["site_id", trunc(to_date("volume_time"), "month").alias("month"), RATE],
        count("*").alias("points"),
        F.sum(DBZ).alias("dbz_sum"),
    )
    site, month = col("site_id"), col("month")
    null_site = lit(None).cast("string")
    null_month = lit(None).cast("date")
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            site_col.alias("site_id"),
            month_col.alias("month"),
        )
        for level, site_col, month_col in (
            ("month", site, month),
            ("site", site, null_month),
            ("network", null_site, null_month),
        )
    ]
    rate_counts = (
        materialize(monthly_counts, "rate-counts")
        .withColumn("group", explode(array(*grouping_sets)))
        .groupBy("group", RATE)
        .agg(F.sum("points").alias("points"), F.sum("dbz_sum").alias("dbz_sum"))
    )
    totals = rate_counts.groupBy("group").agg(
        F.sum("points").alias("points"),
        F.min(RATE).alias("min_rate"),
        F.max(RATE).alias("max_rate"),
        (F.sum(col("points") * col(RATE)) / F.sum("points")).alias("mean_rate"),
        (F.sum("dbz_sum") / F.sum("points")).alias("mean_dbz"),
    )
    return totals.join(_compute_median_rates(rate_counts), "group").select(
        "group.*",
        "points",
        "min_rate",
        "max_rate",
        "mean_rate",
        "median_rate",
        "mean_dbz",
    )


def compare_zr_relations(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Summarize classes per site and Z-R relation, counting points reclassified from the default.

    Relations are applied to pre-aggregated reflectivity values rather than to each point.
    """
    rate_structs = [
        struct(lit(relation).alias("relation"), rain_rate(DBZ, relation).alias(RATE))
        for relation in ZR_RELATIONS
    ]
    rates_by_relation = (
        aggregate_by_sweep(
            to_rain_points(gates, settings),
            selected_sweeps,
            ["site_id", DBZ],
            count("*").alias("count"),
        )
        .withColumn("default_rate", rain_rate(DBZ, DEFAULT_RELATION))
        .select("site_id", "count", "default_rate", inline(array(*rate_structs)))
        .withColumn(CATEGORY, intensity_category(RATE))
    )
    is_reclassified = col(CATEGORY) != intensity_category("default_rate")
    return rates_by_relation.groupBy("site_id", "relation", CATEGORY).agg(
        F.sum("count").alias("points"),
        (F.sum(col("count") * col(RATE)) / F.sum("count")).alias("mean_rate"),
        F.max(RATE).alias("max_rate"),
        F.sum(when(is_reclassified, col("count")).otherwise(0)).alias("reclassified"),
    )


def compute_class_area_and_flux(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compute area and water flux per volume and class. A gate's footprint grows with range."""
    range_km = col("range_km")
    # Sum the area of each gate's full range ring, then divide by the ray count after aggregating.
    ring_km2 = 2 * math.pi * range_km * (range_km / col("gate_idx"))
    has_area = (col("gate_idx") > 0) & is_finite(range_km) & (range_km > 0)
    ring_totals = aggregate_by_sweep(
        to_rain_points(gates.filter(has_area), settings),
        selected_sweeps,
        [*SWEEP_KEY, CATEGORY],
        F.sum(ring_km2).alias("area"),
        F.sum(ring_km2 * col(RATE)).alias("rain"),
    )
    num_rays = col("num_rays")
    return ring_totals.join(selected_sweeps.filter(num_rays > 0), SWEEP_KEY).select(
        *VOLUME_KEY,
        CATEGORY,
        (col("area") / num_rays).alias("area_km2"),
        (col("rain") / num_rays / _MM_KM2_PER_HOUR_IN_M3_PER_SECOND).alias("flux_m3_s"),
        try_divide("rain", "area").alias("areal_mean_rate"),
    )


def aggregate_rain_by_solar_hour(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    sites: DataFrame | None,
) -> DataFrame:
    """Compute mean rate and wet and heavy shares of surface gates by site and local solar hour."""
    volumes = aggregate_by_sweep(
        to_surface_gates(gates, settings),
        selected_sweeps,
        SWEEP_KEY,
        count("*").alias("gates"),
        F.sum(RATE).alias("rate_sum"),
        count_if(col(RATE) >= WET_RATE).alias("wet"),
        count_if(col(RATE) >= HEAVY_RATE).alias("heavy"),
    )
    volumes = with_site_settings(volumes, sites, ["lon"])
    local_hour = pmod(hour("volume_time") + floor(col("lon") / 15 + 0.5), lit(24))
    return volumes.groupBy("site_id", local_hour.cast("int").alias("local_hour")).agg(
        count("*").alias("volumes"),
        count_distinct(to_date("volume_time")).alias("days"),
        (F.sum("rate_sum") / F.sum("gates")).alias("mean_rate"),
        (F.sum("wet") / F.sum("gates")).alias("wet_share"),
        (F.sum("heavy") / F.sum("gates")).alias("heavy_share"),
    )
