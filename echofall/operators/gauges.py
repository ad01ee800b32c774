"""Rain gauges as ground truth: deduplicating readings and pairing them with radar estimates."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    when,
)

from echofall.columns import DBZ, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.geometry import (
    to_ecef_km,
    great_circle_km,
    has_valid_coordinates,
)
from echofall.functions.numeric import finite_or_default, is_finite
from echofall.functions.reflectivity import is_in_dbz_range
from echofall.functions.times import floor_time, minutes_interval
from echofall.operators.surface import to_surface_gates, aggregate_by_sweep
from echofall.settings import RainSettings

READING_KEY = ["gauge_id", "period_start"]
PERIOD_MINUTES = 10
PERIODS_PER_HOUR = 60 // PERIOD_MINUTES

MAX_GATE_DISTANCE_KM = 10.0
_CUBES_PER_AXIS = 4096


def is_valid_reading() -> Column:
    """Check that ``rain_mm`` is finite and non-negative, rejecting nulls, NaNs and error codes."""
    return coalesce(is_finite("rain_mm") & (col("rain_mm") >= 0), lit(False))


def get_latest_valid_readings(messages: DataFrame, gauges: DataFrame) -> DataFrame:
    """Return the latest reading per known gauge and period, omitting the period if it's invalid."""
    return (
        messages.join(gauges, "gauge_id", "semi")
        .groupBy(*READING_KEY)
        .agg(
            F.max(struct("received_at", "reading_id", "rain_mm")).alias("latest"),
            count_distinct("reading_id").alias("versions"),
        )
        .select(*READING_KEY, "latest.reading_id", "latest.rain_mm", "versions")
        .filter(is_valid_reading())
    )


def _spatial_bucket_id(latitude: str, longitude: str) -> Column:
    """Return a position's bucket ID. Buckets are ECEF cubes as wide as the search distance."""
    x, y, z = (
        floor(km / MAX_GATE_DISTANCE_KM) for km in to_ecef_km(latitude, longitude)
    )
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def find_nearest_gates(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    gauges: DataFrame,
    own_site_only: bool = False,
) -> DataFrame:
    """Return the nearest surface gate within 10 km, and its rain rate, per gauge and volume.

    Any gate in range lies in the gauge's spatial bucket or one of the 26 adjacent buckets, so an
    equi-join on bucket ID finds every candidate, including across the date line and at the poles.
    ``above_band`` flags echoes treated as dry only because they exceed the reflectivity limit.
    """
    bucket_offsets = [
        (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z
        for x, y, z in product((-1, 0, 1), repeat=3)
    ]
    site_key = ["site_id"] if own_site_only else []
    gauge_buckets = (
        gauges.filter(has_valid_coordinates("lat", "lon"))
        .withColumn("step", explode(lit(bucket_offsets)))
        .withColumn("cube", _spatial_bucket_id("lat", "lon") + col("step"))
        .select("gauge_id", *site_key, "lat", "lon", "cube")
    )
    distance = great_circle_km(
        col("lat"), col("lon"), col("latitude"), col("longitude")
    )
    candidates = (
        to_surface_gates(gates, settings)
        .withColumn("cube", _spatial_bucket_id("latitude", "longitude"))
        .join(gauge_buckets, ["cube", *site_key])
        .withColumn("distance", distance)
        .filter(col("distance") <= MAX_GATE_DISTANCE_KM)
    )
    dbz = when(is_in_dbz_range(DBZ, settings), col(DBZ)).alias(DBZ)
    above_band = (
        (finite_or_default(DBZ) > settings.max_reflectivity)
        .eqNullSafe(True)
        .alias("above_band")
    )
    gate = struct("distance", "ray_idx", "gate_idx", dbz, RATE, above_band)
    nearest = aggregate_by_sweep(
        candidates, selected_sweeps, ["gauge_id", *SWEEP_KEY], F.min(gate).alias("gate")
    )
    return nearest.select("gauge_id", *VOLUME_KEY, "gate.*").drop("distance")


def explode_period_slots(readings: DataFrame) -> DataFrame:
    """Explode each reading into one row per clock-aligned ten-minute ``slot`` it overlaps.

    A period need not start on a slot boundary, so it can span two slots. Emitting both allows an
    equi-join with observations that includes time in the join key.
    """
    start = col("period_start")
    duration = minutes_interval(PERIOD_MINUTES)
    return (
        readings.withColumn("first_slot", floor_time(start, PERIOD_MINUTES))
        .withColumn("slot", explode(array("first_slot", col("first_slot") + duration)))
        .filter(col("slot") < start + duration)
        .drop("first_slot")
    )


def is_within_period(time_col: str) -> Column:
    """Check whether ``time_col`` falls within the period beginning at ``period_start``."""
    start = col("period_start")
    return (start <= col(time_col)) & (
        col(time_col) < start + minutes_interval(PERIOD_MINUTES)
    )


def join_within_period(
    readings: DataFrame, observations: DataFrame, time_col: str
) -> DataFrame:
    """Join each reading to its gauge's observations whose ``time_col`` falls within its period."""
    bucketed_observations = observations.withColumn(
        "slot", floor_time(time_col, PERIOD_MINUTES)
    )
    joined = explode_period_slots(readings).join(
        bucketed_observations, ["gauge_id", "slot"]
    )
    return joined.filter(is_within_period(time_col)).drop("slot")


def pair_with_radar(readings: DataFrame, own_site_gates: DataFrame) -> DataFrame:
    """Pair each current reading with its own site's mean radar estimate for the same period."""
    return (
        join_within_period(readings, own_site_gates, "volume_time")
        .groupBy(*READING_KEY, "site_id")
        .agg(
            count("*").alias("volumes"),
            F.max("rain_mm").alias("gauge_mm"),
            (avg(RATE) / PERIODS_PER_HOUR).alias("radar_mm"),
            avg(DBZ).alias("mean_dbz"),
            bool_or("above_band").alias("above_band"),
        )
    )
