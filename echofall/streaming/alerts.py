"""Generate one alert per radar and episode of very heavy rain.

A stateful aggregation groups each radar's triggering rays into 15-minute windows. The windows
updated by a micro-batch are then merged into the adjacent stored alerts. A session window could not
emit an alert that is still open without rewriting all alerts on every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_size, col, lit, when, window

from echofall.columns import RAY_KEY
from echofall.functions.reflectivity import VERY_HEAVY_RATE
from echofall.functions.times import timestamp_to_utc, floor_time, minutes_interval
from echofall.storage import files
from echofall.storage.partitions import (
    PartitionedTable,
    partition_by_day,
    partition_by_hour,
)
from echofall.storage.swap import Swap
from echofall.streaming.product import (
    EVENT_TIME,
    StreamingProduct,
    deduplicate_stream,
    with_event_time,
)
from echofall.streaming.ray_rain import gate_rain_rates, filter_low_elevation_rays
from echofall.streaming.replay import replay_rays

MIN_VERY_HEAVY_GATES = 3
MAX_GAP_MINUTES = 15

_ALERT_COLUMNS_DDL = """alert_start timestamp_ntz, alert_end timestamp_ntz, rays bigint, gates bigint,
    peak_rate double"""
_QUARTER_HOUR_KEY = ["site_id", "quarter"]
QUARTER_HOUR_TABLE = PartitionedTable(
    "alert_quarters",
    f"site_id string, quarter timestamp_ntz, {_ALERT_COLUMNS_DDL}",
    partition_by_hour("quarter"),
)
# Partition by end time so that a batch can skip all alerts that ended before its first ray.
ALERTS_TABLE = PartitionedTable(
    "alerts", f"site_id string, {_ALERT_COLUMNS_DDL}", partition_by_day("alert_end")
)


def filter_triggering_rays(rays: DataFrame) -> DataFrame:
    """Return each low-elevation ray with enough very heavy rain gates as a zero-duration alert."""
    very_heavy_rates = F.filter(gate_rain_rates(), lambda rate: rate >= VERY_HEAVY_RATE)
    return (
        filter_low_elevation_rays(rays)
        .withColumn("very_heavy", very_heavy_rates)
        .filter(array_size("very_heavy") >= MIN_VERY_HEAVY_GATES)
        .select(
            *RAY_KEY,
            col("ray_time").alias("alert_start"),
            col("ray_time").alias("alert_end"),
            lit(1).cast("bigint").alias("rays"),
            array_size("very_heavy").cast("bigint").alias("gates"),
            array_max("very_heavy").alias("peak_rate"),
        )
    )


def _alert_aggregates() -> list[Column]:
    return [
        F.min("alert_start").alias("alert_start"),
        F.max("alert_end").alias("alert_end"),
        F.sum("rays").alias("rays"),
        F.sum("gates").alias("gates"),
        F.max("peak_rate").alias("peak_rate"),
    ]


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge each site's alerts that overlap or are at most ``MAX_GAP_MINUTES`` apart.

    Alerts that start in the same quarter hour always merge. Pre-aggregating them limits each
    site's window partition to 96 rows per day, regardless of the number of rays.
    """
    site_window = Window.partitionBy("site_id").orderBy("alert_start")
    max_prev_end = F.max("alert_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("alert_start") <= max_prev_end + minutes_interval(
        MAX_GAP_MINUTES
    )
    return (
        alerts.withColumn("quarter", floor_time("alert_start", MAX_GAP_MINUTES))
        .groupBy("site_id", "quarter")
        .agg(*_alert_aggregates())
        .withColumn("opens", when(is_continuation, 0).otherwise(1))
        .withColumn("spell", F.sum("opens").over(site_window))
        .groupBy("site_id", "spell")
        .agg(*_alert_aggregates())
        .drop("spell")
    )


def _aggregate_quarter_hour_alerts(rays: DataFrame, horizon: str | None) -> DataFrame:
    return (
        deduplicate_stream(
            with_event_time(filter_triggering_rays(rays), "alert_start", horizon),
            RAY_KEY,
        )
        .groupBy("site_id", window(EVENT_TIME, f"{MAX_GAP_MINUTES} minutes"))
        .agg(*_alert_aggregates())
        .withColumn("quarter", timestamp_to_utc("window.start"))
        .drop("window")
    )


def _read_adjacent_alerts(swap: Swap, quarters: DataFrame) -> DataFrame:
    """Read each site's stored alerts in the time range that could merge with ``quarters``."""
    max_gap = minutes_interval(MAX_GAP_MINUTES)
    site_bounds = quarters.groupBy("site_id").agg(
        (F.min("alert_start") - max_gap).alias("earliest"),
        (F.max("alert_end") + max_gap).alias("latest"),
    )
    min_partition = min(
        ALERTS_TABLE.partitions_of(
            site_bounds.withColumnRenamed("earliest", "alert_end")
        )
    )
    names = files.list_names(swap.spark, f"{swap.folder}/{ALERTS_TABLE.root}", "day=")
    partitions = [
        path
        for name in names
        if (path := f"{ALERTS_TABLE.root}/{name}") >= min_partition
    ]
    return (
        ALERTS_TABLE.read(swap.spark, swap.folder, partitions)
        .join(site_bounds, "site_id")
        .filter(col("alert_end") >= col("earliest"))
        .filter(col("alert_start") <= col("latest"))
        .drop("earliest", "latest")
    )


def _upsert_alerts(swap: Swap, quarters: DataFrame) -> None:
    """Merge updated windows into the alerts, subtracting old counts to avoid double counting."""
    partitions = QUARTER_HOUR_TABLE.partitions_of(quarters)
    if not partitions:
        return
    previous_quarters = QUARTER_HOUR_TABLE.read(
        swap.spark, swap.folder, partitions
    ).join(quarters, _QUARTER_HOUR_KEY, "semi")
    retractions = previous_quarters.withColumns(
        {name: -col(name) for name in ("rays", "gates")}
    )
    partial_alerts = _read_adjacent_alerts(swap, quarters).unionByName(
        retractions.unionByName(quarters).drop("quarter")
    )
    QUARTER_HOUR_TABLE.upsert(swap, quarters, _QUARTER_HOUR_KEY)
    ALERTS_TABLE.upsert(
        swap,
        merge_alerts(partial_alerts),
        ["site_id", "alert_start"],
        outdated=partial_alerts,
    )


HEAVY_RAIN_ALERTS = StreamingProduct(
    ALERTS_TABLE, _aggregate_quarter_hour_alerts, _upsert_alerts
)


def stream_heavy_rain_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per radar and episode of very heavy rain; a late ray may merge two alerts."""
    return replay_rays(HEAVY_RAIN_ALERTS, spark, data_dir, output_dir)
