"""Estimate surface rain rates from the filtered gates of each volume's lowest reflectivity sweep.

Sweeps are selected from the small sweep table before gates are filtered; otherwise a lowest sweep
without echoes would silently be replaced by a higher one. Gates are then joined on the sweep key,
which a busy radar cannot skew. Spark broadcasts the sweeps if they are small enough and shuffles
otherwise. It cannot estimate the size of a join result, so other tables are joined after the gates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, radians, struct, tan, when

from echofall.columns import (
    CATEGORY,
    DBZ,
    RATE,
    REFLECTIVITY_MOMENT,
    SWEEP_KEY,
    VOLUME_KEY,
)
from echofall.functions.geometry import flat_earth_altitude, has_valid_coordinates
from echofall.functions.numeric import finite_or_default
from echofall.functions.reflectivity import (
    is_in_dbz_range,
    intensity_category,
    rain_rate,
)
from echofall.operators.bundles import bundle_rows, explode_bundles
from echofall.operators.partitioning import estimate_tasks_for_sweeps
from echofall.operators.sites import with_site_settings
from echofall.settings import DEFAULT_RAIN, DEFAULT_SITE, RainSettings, SiteSettings

# A sweep without a recorded angle is assumed to follow the usual steps of half a degree.
ELEVATION_STEP = 0.5

RAINFALL_SCHEMA = """
    site_id string, volume_time timestamp_ntz, ray_idx int, gate_idx int, latitude double,
    longitude double, altitude double, reflectivity_dbz double, sweep_number int,
    elevation_angle double, rainfall_rate_mm_hr double, rainfall_intensity_category string,
    timestamp timestamp_ntz"""
RAINFALL_COLUMNS = [field.split()[0] for field in RAINFALL_SCHEMA.split(",")]

_POINT_VALUES = ["ray_idx", "gate_idx", "latitude", "longitude", DBZ]


def sweep_angle() -> Column:
    """Return a sweep's ``elevation`` if finite, otherwise an angle inferred from its number."""
    return finite_or_default("elevation", (col("sweep_number") + 1.0) * ELEVATION_STEP)


def filter_reflectivity(df: DataFrame) -> DataFrame:
    """Keep reflectivity sweeps or rays; velocity and spectrum width do not measure rainfall."""
    return df.filter(col("moment") == REFLECTIVITY_MOMENT)


def select_lowest_sweeps(sweeps: DataFrame) -> DataFrame:
    """Select each volume's lowest reflectivity sweep, breaking ties by lowest sweep number.

    The result includes ``sweep_number``, ``elevation_angle``, ``num_rays``, ``angle_assumed``, the
    number of ``candidates``, and the ``beam_slope`` and ``timestamp`` shared by the sweep's points.
    """
    sweep = struct(
        sweep_angle().alias("elevation_angle"),
        "sweep_number",
        "num_rays",
        finite_or_default("elevation").isNull().alias("angle_assumed"),
        coalesce("sweep_time", "volume_time").alias("timestamp"),
    )
    slope = tan(radians("lowest.elevation_angle"))
    return (
        filter_reflectivity(sweeps)
        .groupBy(*VOLUME_KEY)
        .agg(F.min(sweep).alias("lowest"), count("*").alias("candidates"))
        .select(*VOLUME_KEY, "lowest.*", "candidates", slope.alias("beam_slope"))
    )


def to_surface_gates(gates: DataFrame, settings: RainSettings) -> DataFrame:
    """Return gates with valid coordinates, adding a rain rate that is zero outside the dBZ range.

    Dry gates are kept because area means and climatologies must include them.
    """
    rate = when(
        is_in_dbz_range(DBZ, settings), rain_rate(DBZ, settings.relation)
    ).otherwise(0.0)
    return gates.filter(has_valid_coordinates()).withColumn(RATE, rate)


def with_rain_rate_and_class(points: DataFrame, settings: RainSettings) -> DataFrame:
    """Add the rain rate and its intensity class."""
    with_rate = points.withColumn(RATE, rain_rate(DBZ, settings.relation))
    return with_rate.withColumn(CATEGORY, intensity_category(RATE))


def _filter_located_in_band(gates: DataFrame, settings: RainSettings) -> DataFrame:
    return gates.filter(has_valid_coordinates() & is_in_dbz_range(DBZ, settings))


def to_rain_points(gates: DataFrame, settings: RainSettings) -> DataFrame:
    """Return gates with valid coordinates and in-range dBZ, adding their rain rate and class."""
    return with_rain_rate_and_class(_filter_located_in_band(gates, settings), settings)


def filter_to_sweeps(df: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Keep the rows whose sweep key appears in ``sweeps``."""
    return df.join(sweeps, SWEEP_KEY, "semi")


def aggregate_by_sweep(
    gates: DataFrame,
    sweeps: DataFrame,
    keys: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate the gates of the given sweeps by sweep and ``keys`` without shuffling raw gates.

    Gates are aggregated map-side and other sweeps are filtered out afterwards, so keys and
    aggregates must be safe to evaluate on any gate. Unless ``keys`` includes the sweep key, each
    group has one partial result per sweep, which the caller must combine.
    """
    key_names = [key for key in keys if isinstance(key, str)]
    extra_keys = [name for name in SWEEP_KEY if name not in key_names]
    aggregated = gates.groupBy(*extra_keys, *keys).agg(*aggregates)
    filtered = filter_to_sweeps(aggregated, sweeps.select(*SWEEP_KEY))
    return filtered.select(*aggregated.drop(*extra_keys).columns)


def rain_points(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Return the selected sweeps' rain points with rate, class and all gate and sweep columns."""
    return with_rain_rate_and_class(
        _filter_located_in_band(gates, settings).join(selected_sweeps, SWEEP_KEY),
        settings,
    )


def _partition_points_by_sweep(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    num_partitions: int,
) -> DataFrame:
    """Like ``rain_points``, but partitioned by sweep in one shuffle of bundled raw gates."""
    bundles = bundle_rows(
        _filter_located_in_band(gates, settings), SWEEP_KEY, _POINT_VALUES
    )
    joined = bundles.repartition(num_partitions, *SWEEP_KEY).join(
        selected_sweeps.hint("shuffle_hash"), SWEEP_KEY
    )
    return with_rain_rate_and_class(explode_bundles(joined, _POINT_VALUES), settings)


def with_altitude(points: DataFrame) -> DataFrame:
    """Add ``altitude`` in metres. Requires ``beam_slope`` and the site settings columns."""
    lat_offset = col("latitude") - col("lat")
    lon_offset = col("longitude") - col("lon")
    return points.withColumn(
        "altitude",
        flat_earth_altitude(lat_offset, lon_offset, col("alt"), col("beam_slope")),
    )


def estimate_rainfall(
    gates: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame | None = None,
    settings: RainSettings = DEFAULT_RAIN,
    fallback: SiteSettings = DEFAULT_SITE,
    by_sweep: bool = False,
) -> DataFrame:
    """Build the rainfall table: one row per point, with position, altitude, rate, class and time.

    ``by_sweep`` partitions the result by sweep, far more cheaply than shuffling individual points.
    """
    selected_sweeps = select_lowest_sweeps(sweeps)
    if by_sweep:
        sweeps_with_site = with_site_settings(selected_sweeps, sites, fallback=fallback)
        num_partitions = estimate_tasks_for_sweeps(filter_reflectivity(sweeps))
        points = _partition_points_by_sweep(
            gates, sweeps_with_site, settings, num_partitions
        )
    else:
        points = with_site_settings(
            rain_points(gates, selected_sweeps, settings), sites, fallback=fallback
        )
    return with_altitude(points).select(*RAINFALL_COLUMNS)
