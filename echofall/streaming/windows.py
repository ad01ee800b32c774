"""Streaming rain statistics per radar over 30-minute sliding windows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, window

from echofall.columns import RAY_KEY
from echofall.functions.times import timestamp_to_utc, minutes_interval
from echofall.sources.tables import SCHEMAS
from echofall.storage.partitions import PartitionedTable, partition_by_hour
from echofall.storage.scratch import resolve_output_dir
from echofall.storage.swap import Swap
from echofall.streaming.product import (
    EVENT_TIME,
    StreamingProduct,
    deduplicate_stream,
    with_event_time,
)
from echofall.streaming.ray_rain import (
    TOTALS_SCHEMA,
    filter_low_elevation_rays,
    tally,
    rain_total_aggregates,
)
from echofall.streaming.replay import replay_table

WINDOW_DURATION = "30 minutes"
SLIDE_DURATION = "10 minutes"

# Lateness uses each ray's own timestamps, so results do not depend on micro-batch boundaries.
MAX_DELAY_MINUTES = 30

_WINDOW_KEY = ["site_id", "window_start"]
_RAIN_WINDOWS_TABLE = PartitionedTable(
    "rain_windows",
    f"site_id string, window_start timestamp_ntz, {TOTALS_SCHEMA}",
    partition_by_hour("window_start"),
)
_LATE_RAYS_TABLE = PartitionedTable(
    "late_rays", SCHEMAS["ray_feed"], partition_by_hour("ray_time")
)


def _is_too_late() -> Column:
    return col("received_at") > col("ray_time") + minutes_interval(MAX_DELAY_MINUTES)


def _aggregate_window_rainfall(rays: DataFrame, horizon: str | None) -> DataFrame:
    ray_stats = tally(
        filter_low_elevation_rays(rays.filter(~_is_too_late())), "ray_time"
    )
    return (
        deduplicate_stream(with_event_time(ray_stats, "ray_time", horizon), RAY_KEY)
        .groupBy("site_id", window(EVENT_TIME, WINDOW_DURATION, SLIDE_DURATION))
        .agg(*rain_total_aggregates())
        .filter(col("points") > 0)
        .withColumn("window_start", timestamp_to_utc("window.start"))
    )


RAIN_WINDOWS = StreamingProduct(
    _RAIN_WINDOWS_TABLE,
    _aggregate_window_rainfall,
    partial(_RAIN_WINDOWS_TABLE.upsert, key=_WINDOW_KEY),
)


def _filter_late_rays(rays: DataFrame, _horizon: str | None) -> DataFrame:
    return rays.filter(_is_too_late())


def _upsert_late_rays(swap: Swap, late: DataFrame) -> None:
    _LATE_RAYS_TABLE.upsert(swap, late.distinct(), RAY_KEY)


# Late rays excluded from ``RAIN_WINDOWS``. This product is stateless, so it needs no watermark.
LATE_RAYS = StreamingProduct(_LATE_RAYS_TABLE, _filter_late_rays, _upsert_late_rays)


def stream_rain_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain sliding-window rain statistics per radar, routing late rays to a separate table."""
    folder = resolve_output_dir(spark, output_dir)
    rays = replay_table(
        spark, data_dir, "ray_feed", f"{folder}/{_RAIN_WINDOWS_TABLE.name}"
    )
    # Run both queries concurrently so one can use the cores while the other commits a batch.
    late_rays_query = LATE_RAYS.start(rays, f"{folder}/{_LATE_RAYS_TABLE.name}")
    try:
        window_stats = RAIN_WINDOWS.catch_up(
            rays, f"{folder}/{_RAIN_WINDOWS_TABLE.name}"
        )
        late_rays_query.awaitTermination()
    finally:
        late_rays_query.stop()
    return window_stats
