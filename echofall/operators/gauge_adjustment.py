"""Radar-gauge comparison: verification scores, bias adjustment, blending and Z-R fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    lit,
    log10,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from echofall.columns import (
    CATEGORY,
    CELL_KEY,
    DBZ,
    POINT_KEY,
    RATE,
    SWEEP_KEY,
    VOLUME_KEY,
)
from echofall.functions.geometry import has_valid_coordinates, to_grid_cell
from echofall.functions.reflectivity import intensity_category, power_law_rate
from echofall.functions.times import floor_time, minutes_interval
from echofall.operators.gauges import PERIODS_PER_HOUR
from echofall.operators.resampling import SLOTS_PER_HOUR
from echofall.operators.surface import rain_points
from echofall.settings import ZR_RELATIONS, RainSettings
from echofall.storage.scratch import materialize

WET_MM = 0.1

# A gauge is stuck if the radar has measured this much rain there since its last non-zero reading.
STUCK_AFTER_WET_PERIODS = 3
STUCK_AFTER_MM = 1.0

# A spike is a reading of at least SPIKE_MM that exceeds SPIKE_RATIO times the radar estimate. A
# gauge is erratic if spikes reach both this count and this fraction of its recent periods.
SPIKE_MM = 20.0
SPIKE_RATIO = 10
ERRATIC_SPIKES = 2
ERRATIC_SHARE = 0.01
RECENT_PERIODS = 1000

# A volume's bias is estimated from wet pairs whose period starts within this lookback window.
BIAS_WINDOW_MINUTES = (10, 60)
MIN_BIAS_PAIRS = 5

CORRECTION_RADIUS_CELLS = 2
NEGLIGIBLE_RATE = 1e-6

MIN_FIT_GAUGE_MM = 0.2
MIN_FIT_PAIRS = 5

# A fitted relation is used only if its coefficients lie in the range reported for rain.
PLAUSIBLE_A = (15.0, 1500.0)
PLAUSIBLE_B = (1.0, 3.0)


def _has_variation(column: Column) -> Column:
    return F.min(column) < F.max(column)


def compute_verification_scores(pairs: DataFrame) -> DataFrame:
    """Compute radar-gauge bias, errors, correlation and detection counts per site."""
    radar = col("radar_mm")
    gauge = col("gauge_mm")
    correlation = try_divide(
        covar_pop(radar, gauge), stddev_pop(radar) * stddev_pop(gauge)
    )
    radar_wet = radar >= WET_MM
    gauge_wet = gauge >= WET_MM
    return pairs.groupBy("site_id").agg(
        count("*").alias("pairs"),
        try_divide(F.sum(radar), F.sum(gauge)).alias("bias"),
        avg(F.abs(radar - gauge)).alias("mae_mm"),
        sqrt(avg((radar - gauge) * (radar - gauge))).alias("rmse_mm"),
        when(_has_variation(radar) & _has_variation(gauge), correlation).alias(
            "correlation"
        ),
        count_if(radar_wet & gauge_wet).alias("hits"),
        count_if(gauge_wet & ~radar_wet).alias("misses"),
        count_if(radar_wet & ~gauge_wet).alias("false_alarms"),
    )


def classify_gauge_health(pairs: DataFrame) -> DataFrame:
    """Classify each gauge as ``stuck``, ``erratic`` or ``sound``, with gauge and radar totals.

    The status depends on the gauge's latest run of zeros and its recent ``spikes``, so a gauge can
    fail and recover. A hail core above the reflectivity limit suppresses the radar estimate, so a
    high reading beneath one is not counted as a spike.
    """
    radar = col("radar_mm")
    gauge = col("gauge_mm")
    recency_window = Window.partitionBy("gauge_id", "site_id").orderBy(
        desc("period_start")
    )
    flagged_pairs = pairs.withColumns(
        {
            "is_recent": row_number().over(recency_window) <= RECENT_PERIODS,
            "is_missed": (F.max(gauge).over(recency_window) == 0) & (radar >= WET_MM),
        }
    )
    is_spike = (gauge >= SPIKE_MM) & (gauge > SPIKE_RATIO * radar) & ~col("above_band")
    spikes = count_if(col("is_recent") & is_spike)
    is_erratic = (spikes >= ERRATIC_SPIKES) & (
        spikes >= ERRATIC_SHARE * count_if("is_recent")
    )
    missed_mm = F.sum(when(col("is_missed"), radar))
    is_stuck = (count_if("is_missed") >= STUCK_AFTER_WET_PERIODS) & (
        missed_mm >= STUCK_AFTER_MM
    )
    first_missed = F.min(when(col("is_missed"), col("period_start")))
    return flagged_pairs.groupBy("gauge_id", "site_id").agg(
        count("*").alias("pairs"),
        F.sum(gauge).alias("gauge_total_mm"),
        F.sum(radar).alias("radar_total_mm"),
        spikes.alias("spikes"),
        when(is_stuck, first_missed).alias("stuck_since"),
        when(is_stuck, "stuck")
        .when(is_erratic, "erratic")
        .otherwise("sound")
        .alias("verdict"),
    )


def compute_bias_factors(selected_sweeps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each selected sweep's gauge/radar ``factor`` and pair count over the past hour."""
    period_totals = (
        pairs.filter((col("gauge_mm") >= WET_MM) & (col("radar_mm") >= WET_MM))
        .groupBy("site_id", "period_start")
        .agg(
            count("*").alias("n"),
            F.sum("gauge_mm").alias("gauge"),
            F.sum("radar_mm").alias("radar"),
        )
        .withColumn("first_hour", floor_time("period_start", 60))
        .withColumn(
            "hour",
            explode(array("first_hour", col("first_hour") + minutes_interval(60))),
        )
    )
    volumes = selected_sweeps.select(*SWEEP_KEY)
    earliest, latest = (
        col("period_start") + minutes_interval(lag) for lag in BIAS_WINDOW_MINUTES
    )
    recent_bias = (
        volumes.withColumn("hour", floor_time("volume_time", 60))
        .join(period_totals, ["site_id", "hour"])
        .filter(col("volume_time").between(earliest, latest))
        .groupBy(*VOLUME_KEY)
        .agg(
            F.sum("n").alias("pairs"), (F.sum("gauge") / F.sum("radar")).alias("ratio")
        )
    )
    return volumes.join(recent_bias, VOLUME_KEY, "left").select(
        *SWEEP_KEY,
        coalesce("pairs", lit(0)).alias("pairs"),
        when(col("pairs") >= MIN_BIAS_PAIRS, col("ratio"))
        .otherwise(1.0)
        .alias("factor"),
    )


def adjust_for_bias(
    gates: DataFrame, factors: DataFrame, settings: RainSettings
) -> DataFrame:
    """Multiply each point's rate by its volume's bias factor and reclassify its intensity."""
    points = rain_points(gates, materialize(factors, "bias-factors"), settings)
    return points.select(
        *POINT_KEY,
        "pairs",
        "factor",
        (col(RATE) * col("factor")).alias("adjusted_rate"),
    ).withColumn("adjusted_category", intensity_category("adjusted_rate"))


def blend_with_gauges(
    mosaic: DataFrame, readings: DataFrame, gauges: DataFrame
) -> DataFrame:
    """Correct each mosaic cell by the distance-weighted mean of nearby gauge-minus-radar residuals.

    Gauges are pre-aggregated per cell. Cells with gauges are exploded over the correction radius,
    and every cell keeps its own rate at offset zero, so the mosaic is scanned only once.
    """
    slot_cell_key = ["slot_start", *CELL_KEY]
    gauge_totals = (
        readings.join(gauges.filter(has_valid_coordinates("lat", "lon")), "gauge_id")
        .groupBy(col("period_start").alias("slot_start"), *to_grid_cell("lat", "lon"))
        .agg(
            count("*").alias("n"),
            F.sum(SLOTS_PER_HOUR * col("rain_mm")).alias("gauge_sum"),
        )
    )
    radius = when(col("n").isNull(), 0).otherwise(CORRECTION_RADIUS_CELLS)
    dy, dx = col("dy"), col("dx")
    weight = 1 / (1 + dy * dy + dx * dx)
    residual = F.sum(weight * (col("gauge_sum") - col("n") * col("rate")))
    corrected = col("radar_rate") + coalesce("correction", lit(0.0))
    return (
        mosaic.join(gauge_totals, slot_cell_key, "left")
        .withColumn("dy", explode(sequence(-radius, radius)))
        .withColumn("dx", explode(sequence(-radius, radius)))
        .withColumns({"cell_y": col("cell_y") + dy, "cell_x": col("cell_x") + dx})
        .groupBy(*slot_cell_key)
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("gauges"),
            F.max(when((dy == 0) & (dx == 0), col("rate"))).alias("radar_rate"),
            (residual / F.sum(weight * col("n"))).alias("correction"),
        )
        .filter(col("radar_rate").isNotNull())
        .withColumn(
            "corrected_rate",
            when(corrected < NEGLIGIBLE_RATE, 0.0).otherwise(corrected),
        )
        .drop("correction")
    )


def fit_zr_relations(pairs: DataFrame) -> DataFrame:
    """Fit ``a`` and ``b`` in ``Z = a * R^b`` per site by least squares in log-log space."""
    log_rate = log10(PERIODS_PER_HOUR * col("gauge_mm"))
    log_z = col("mean_dbz") / 10
    covariance = covar_pop(log_z, log_rate)
    slope = try_divide(covariance, var_pop(log_rate))
    residual_variance = greatest(var_pop(log_z) - slope * covariance, lit(0.0))
    return (
        pairs.filter((col("gauge_mm") >= MIN_FIT_GAUGE_MM) & (col("mean_dbz") > 0))
        .groupBy("site_id")
        .agg(
            count("*").alias("pairs"),
            F.pow(10.0, avg(log_z) - slope * avg(log_rate)).alias("a"),
            slope.alias("b"),
            (10 * sqrt(residual_variance)).alias("rmse_db"),
            _has_variation(col("gauge_mm")).alias("varies"),
        )
        .filter((col("pairs") >= MIN_FIT_PAIRS) & col("varies"))
        .drop("varies")
    )


def apply_site_zr_relations(
    points: DataFrame, relations: DataFrame, fallback: str
) -> DataFrame:
    """Compute rain rates with each site's fitted Z-R relation if plausible, else ``fallback``."""
    a, b = col("a"), col("b")
    plausible_relations = relations.filter(
        a.between(*PLAUSIBLE_A) & b.between(*PLAUSIBLE_B)
    )
    fallback_a, fallback_b = map(lit, ZR_RELATIONS[fallback])
    return (
        points.join(plausible_relations, "site_id", "left")
        .select(
            *POINT_KEY,
            when(a.isNull(), fallback).otherwise("fitted").alias("relation"),
            power_law_rate(DBZ, coalesce(a, fallback_a), coalesce(b, fallback_b)).alias(
                RATE
            ),
        )
        .withColumn(CATEGORY, intensity_category(RATE))
    )
