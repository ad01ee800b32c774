"""Live feed health metrics: rays, duplicates and delays per radar and 10-minute arrival window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, window

from echofall.columns import RAY_KEY
from echofall.functions.times import timestamp_to_utc, seconds_between
from echofall.storage.partitions import PartitionedTable, partition_by_hour
from echofall.streaming.product import (
    EVENT_TIME,
    StreamingProduct,
    deduplicate_stream,
    with_event_time,
)
from echofall.streaming.replay import replay_rays

WINDOW_DURATION = "10 minutes"
LATE_THRESHOLD_SECONDS = 600

_WINDOW_KEY = ["site_id", "window_start"]
_FEED_HEALTH_TABLE = PartitionedTable(
    "feed_health",
    """site_id string, window_start timestamp_ntz, rays bigint, copies bigint, late_rays bigint,
    mean_delay_seconds double, max_delay_seconds double""",
    partition_by_hour("window_start"),
)


def _aggregate_feed_health(rays: DataFrame, horizon: str | None) -> DataFrame:
    """Aggregate the union of all messages (null delay) and deduplicated rays (with their delay)."""
    messages = with_event_time(rays, "received_at", horizon)
    delay = seconds_between("ray_time", "received_at").cast("double").alias("delay")
    ray_delays = deduplicate_stream(
        messages.select(*RAY_KEY, EVENT_TIME, delay), RAY_KEY
    )
    return (
        ray_delays.unionByName(
            messages.select("site_id", EVENT_TIME), allowMissingColumns=True
        )
        .groupBy("site_id", window(EVENT_TIME, WINDOW_DURATION))
        .agg(
            count("delay").alias("rays"),
            (count_if(isnull("delay")) - count("delay")).alias("copies"),
            count_if(col("delay") > LATE_THRESHOLD_SECONDS).alias("late_rays"),
            avg("delay").alias("mean_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .withColumn("window_start", timestamp_to_utc("window.start"))
    )


FEED_HEALTH = StreamingProduct(
    _FEED_HEALTH_TABLE,
    _aggregate_feed_health,
    partial(_FEED_HEALTH_TABLE.upsert, key=_WINDOW_KEY),
)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rays, duplicates, late rays and delays per radar and 10-minute arrival window.

    A window is written by the first micro-batch with data for it and updated by later ones. A
    ray's delay is the time from measurement to arrival; duplicates do not count it again.
    """
    return replay_rays(FEED_HEALTH, spark, data_dir, output_dir)
