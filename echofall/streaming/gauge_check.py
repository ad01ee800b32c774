"""Compare streaming gauge readings with the radar beam above each gauge.

Either side may arrive days before the other. The stream-stream join buffers both in state and emits
each matching reading and ray once. The matches are stored, then aggregated into the checks table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, get, lit, pmod

from echofall.columns import RAY_KEY
from echofall.functions.geometry import (
    great_circle_km,
    has_valid_coordinates,
    initial_bearing,
)
from echofall.functions.numeric import floor_int
from echofall.functions.reflectivity import code_to_dbz
from echofall.functions.times import floor_time
from echofall.operators.gauges import (
    PERIOD_MINUTES,
    PERIODS_PER_HOUR,
    READING_KEY,
    is_valid_reading,
    is_within_period,
    explode_period_slots,
)
from echofall.operators.geolocation import BEAM_SITE_COLUMNS
from echofall.operators.sites import with_site_settings
from echofall.sources.tables import read_table
from echofall.storage.partitions import PartitionedTable, partition_by_hour
from echofall.storage.scratch import materialize, resolve_output_dir
from echofall.storage.swap import Swap
from echofall.streaming.product import (
    EVENT_TIME,
    StreamingProduct,
    deduplicate_stream,
    with_event_time,
)
from echofall.streaming.ray_rain import banded_rate, filter_low_elevation_rays
from echofall.streaming.replay import replay_table

# Gauges closer to the radar than this have no meaningful bearing.
MIN_DISTANCE_KM = 1.0

_READING_COLUMNS_DDL = "reading_id bigint, gauge_id bigint, period_start timestamp_ntz"
_MATCHES_TABLE = PartitionedTable(
    "gauge_matches",
    f"""{_READING_COLUMNS_DDL}, rain_mm double, site_id string, volume_time timestamp_ntz, sweep_number int,
    ray_idx int, rate double""",
    partition_by_hour("period_start"),
)
_CHECKS_TABLE = PartitionedTable(
    "gauge_checks",
    f"{_READING_COLUMNS_DDL}, rays bigint, radar_mm double, gauge_mm double",
    partition_by_hour("period_start"),
)


def compute_gauge_geometry(gauges: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Return the ``bearing`` and ``distance`` of each in-range gauge from its assigned radar."""
    valid_gauges = gauges.filter(
        has_valid_coordinates("lat", "lon")
    ).withColumnsRenamed({"lat": "gauge_lat", "lon": "gauge_lon"})
    coordinate_cols = [col(name) for name in ("lat", "lon", "gauge_lat", "gauge_lon")]
    return (
        with_site_settings(valid_gauges, sites, BEAM_SITE_COLUMNS)
        .select(
            "gauge_id",
            "site_id",
            "max_range_km",
            initial_bearing(*coordinate_cols).alias("bearing"),
            great_circle_km(*coordinate_cols).alias("distance"),
        )
        .filter(col("distance").between(MIN_DISTANCE_KM, col("max_range_km")))
    )


def join_rays_to_gauges(rays: DataFrame, sights: DataFrame) -> DataFrame:
    """Join low-elevation rays to the gauges on their bearing, with the ``rate`` at each gauge."""
    num_rays = col("num_rays")
    gauge_ray_idx = pmod(floor_int(col("bearing") * num_rays / 360 + 0.5), num_rays)
    gate_idx = floor_int(
        col("distance") * (col("num_gates") - 1) / col("max_range_km") + 0.5
    )
    return (
        filter_low_elevation_rays(rays)
        .filter(num_rays > 0)
        .join(sights, "site_id")
        .filter(col("ray_idx") == gauge_ray_idx)
        .withColumn("dbz", code_to_dbz(get("codes", gate_idx)))
        .withColumn("rate", coalesce(banded_rate(col("dbz")), lit(0.0)))
        .select("gauge_id", *RAY_KEY, "ray_time", "rate")
    )


def _join_readings_to_rays(
    messages: DataFrame, sights: DataFrame, rays: DataFrame, horizon: str | None
) -> DataFrame:
    def deduplicate_per_slot(df: DataFrame, key: list[str]) -> DataFrame:
        return deduplicate_stream(
            with_event_time(df, "slot", horizon).drop("slot"), key
        )

    readings = explode_period_slots(
        messages.filter(is_valid_reading()).drop("received_at")
    )
    gauge_rays = join_rays_to_gauges(rays, sights)
    gauge_rays = gauge_rays.withColumn("slot", floor_time("ray_time", PERIOD_MINUTES))
    return (
        deduplicate_per_slot(readings, ["reading_id"])
        .join(
            deduplicate_per_slot(gauge_rays, ["gauge_id", *RAY_KEY]),
            ["gauge_id", EVENT_TIME],
        )
        .filter(is_within_period("ray_time"))
    )


def _write_gauge_checks(swap: Swap, new_matches: DataFrame) -> None:
    partitions = _MATCHES_TABLE.partitions_of(new_matches)
    existing_matches = _MATCHES_TABLE.read(swap.spark, swap.folder, partitions)
    matches = existing_matches.unionByName(
        new_matches.select(*existing_matches.columns)
    ).distinct()
    checks = matches.groupBy(
        "reading_id", *READING_KEY, col("rain_mm").alias("gauge_mm")
    ).agg(count("*").alias("rays"), (avg("rate") / PERIODS_PER_HOUR).alias("radar_mm"))
    _MATCHES_TABLE.replace(swap, partitions, matches)
    _CHECKS_TABLE.replace(swap, _CHECKS_TABLE.partitions_of(new_matches), checks)


def build_gauge_check_product(
    messages: DataFrame, gauges: DataFrame, sites: DataFrame | None
) -> StreamingProduct:
    """Build the gauge check for a stream of gauge messages, to be started on a stream of rays."""
    gauge_geometry = materialize(compute_gauge_geometry(gauges, sites), "sight-lines")
    return StreamingProduct(
        _CHECKS_TABLE,
        partial(_join_readings_to_rays, messages, gauge_geometry),
        _write_gauge_checks,
        mode="append",
    )


def stream_gauge_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the gauge and ray streams to compare each reading with the beam above the gauge."""
    folder = f"{resolve_output_dir(spark, output_dir)}/{_CHECKS_TABLE.name}"
    product = build_gauge_check_product(
        replay_table(spark, data_dir, "gauge_readings", folder),
        read_table(spark, data_dir, "gauges"),
        read_table(spark, data_dir, "radar_sites"),
    )
    return product.catch_up(replay_table(spark, data_dir, "ray_feed", folder), folder)
