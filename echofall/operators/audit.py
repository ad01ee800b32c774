"""Data quality checks for the gridded archive: completeness, plausibility and scan regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    least,
    lit,
    min_by,
    struct,
    when,
)

from echofall.columns import DBZ, SWEEP_KEY
from echofall.functions.geometry import has_valid_coordinates
from echofall.functions.numeric import finite_or_default, floor_int, is_finite
from echofall.functions.times import whole_seconds_between
from echofall.operators.ordering import with_next_volume_time
from echofall.settings import RainSettings
from echofall.sources.volume_format import PLAUSIBLE_SPAN_DBZ

RING_WIDTH_KM = 25
ALTITUDE_TOLERANCE_M = 500

# An interval above this multiple of the site's most frequent interval indicates missing scans.
GAP_FACTOR = 1.5


def find_shape_mismatches(gates: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Find sweeps that are unlisted, empty, incomplete or indexed outside their declared shape."""
    gate_stats = gates.groupBy(*SWEEP_KEY).agg(
        count("*").alias("stored"),
        F.min(least("ray_idx", "gate_idx")).alias("lowest_idx"),
        F.max("ray_idx").alias("last_ray"),
        F.max("gate_idx").alias("last_gate"),
    )
    expected_gates = col("num_rays").cast("bigint") * col("num_gates")
    is_out_of_bounds = (
        (col("lowest_idx") < 0)
        | (col("last_ray") >= col("num_rays"))
        | (col("last_gate") >= col("num_gates"))
    )
    mismatch_type = (
        when(expected_gates.isNull(), "unlisted")
        .when(col("stored").isNull(), "no_gates")
        .when(is_out_of_bounds, "out_of_shape")
        .when(col("stored") < expected_gates, "incomplete")
    )
    return (
        sweeps.join(gate_stats, SWEEP_KEY, "full")
        .select(
            *SWEEP_KEY,
            mismatch_type.alias("problem"),
            expected_gates.alias("expected_gates"),
            coalesce("stored", lit(0)).alias("stored_gates"),
        )
        .filter(col("problem").isNotNull())
    )


def check_sweep_plausibility(gates: DataFrame) -> DataFrame:
    """Compute each stored sweep's share of valid gates and whether its dBZ span is plausible."""
    dbz = finite_or_default(DBZ)
    span = F.max(dbz) - F.min(dbz)
    min_span, max_span = PLAUSIBLE_SPAN_DBZ
    return gates.groupBy(*SWEEP_KEY).agg(
        count("*").alias("gates"),
        count(dbz).alias("valid_gates"),
        (count(dbz) / count("*")).alias("valid_share"),
        F.min(dbz).alias("min_dbz"),
        F.max(dbz).alias("max_dbz"),
        span.alias("span_dbz"),
        coalesce((span > min_span) & (span < max_span), lit(False)).alias("plausible"),
    )


def count_filter_outcomes(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Count, per site, the gates that the rainfall job keeps and those that each filter drops.

    Gates are pre-aggregated per sweep, so the join with the selected sweeps shuffles only counts.
    """
    dbz = col(DBZ)
    filter_status = (
        when(dbz.isNull() | isnan(dbz), "no_data")
        .when(~is_finite(dbz), "infinite")
        .when(dbz < settings.min_reflectivity, "below_band")
        .when(dbz > settings.max_reflectivity, "above_band")
        .when(has_valid_coordinates(), when(dbz > 0, "kept_rain").otherwise("kept_dry"))
        .otherwise("no_position")
    )
    outcome = when(col("is_chosen"), col("verdict")).otherwise("other_sweep")
    return (
        gates.groupBy(*SWEEP_KEY, filter_status.alias("verdict"))
        .count()
        .join(
            selected_sweeps.select(*SWEEP_KEY, lit(True).alias("is_chosen")),
            SWEEP_KEY,
            "left",
        )
        .groupBy("site_id", outcome.alias("outcome"))
        .agg(F.sum("count").alias("gates"))
        .withColumn(
            "share", col("gates") / F.sum("gates").over(Window.partitionBy("site_id"))
        )
    )


def compute_altitude_error_by_ring(points: DataFrame) -> DataFrame:
    """Compare flat-earth ``altitude`` with curved-earth beam height, by site and range ring."""
    beam_altitude = 1000 * col("height_km") + col("alt")
    exceeds_tolerance = F.abs(col("altitude") - beam_altitude) > ALTITUDE_TOLERANCE_M
    return (
        points.filter(is_finite("range_km") & is_finite("height_km"))
        .groupBy("site_id", floor_int(col("range_km") / RING_WIDTH_KM).alias("ring"))
        .agg(
            count("*").alias("points"),
            avg("altitude").alias("mean_altitude"),
            avg(beam_altitude).alias("mean_beam_altitude"),
            count_if(exceeds_tolerance).alias("points_off"),
        )
    )


def find_scan_gaps(sweeps: DataFrame) -> DataFrame:
    """Find scan intervals longer than ``GAP_FACTOR`` times the site's most frequent interval."""
    intervals = (
        with_next_volume_time(sweeps)
        .filter(col("next_time").isNotNull())
        .select(
            "site_id",
            col("volume_time").alias("gap_start"),
            col("next_time").alias("gap_end"),
            whole_seconds_between("volume_time", "next_time").alias("gap_seconds"),
        )
    )
    most_frequent_first = struct(-col("count"), "gap_seconds")
    modal_intervals = (
        intervals.groupBy("site_id", "gap_seconds")
        .count()
        .groupBy("site_id")
        .agg(min_by("gap_seconds", most_frequent_first).alias("usual_seconds"))
    )
    return intervals.join(modal_intervals, "site_id").filter(
        col("gap_seconds") > GAP_FACTOR * col("usual_seconds")
    )
