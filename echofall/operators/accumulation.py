"""Rainfall accumulation: hourly and daily depths, design maxima and rain events.

The mosaic has at most one row per cell and slot, so a window partitioned by cell is bounded at
52,704 rows per year, regardless of the number of radars and gates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from echofall.columns import CELL_KEY, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.reflectivity import WET_RATE
from echofall.functions.times import (
    epoch_seconds,
    floor_time,
    minutes_interval,
    seconds_between,
)
from echofall.operators.ordering import with_next_volume_time
from echofall.operators.resampling import SLOT_MINUTES, SLOTS_PER_HOUR
from echofall.operators.surface import rain_points
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

# A scan is forward-filled until the next one, for at most this many minutes.
MAX_HOLD_MINUTES = 15

DESIGN_DURATIONS_MINUTES = (10, 30, 60, 180)
MIN_PEAK_DEPTH_MM = 0.1
MAX_EVENT_STEP_MINUTES = 30


def compute_hold_durations(selected_sweeps: DataFrame) -> DataFrame:
    """Compute hold ``hours`` and the site's ``covered_minutes`` per volume and clock hour."""
    start = col("volume_time")
    hold_intervals = with_next_volume_time(selected_sweeps).select(
        *VOLUME_KEY,
        least("next_time", start + minutes_interval(MAX_HOLD_MINUTES)).alias("end"),
        floor_time(start, 60).alias("first_hour"),
    )
    hour_start = col("hour_start")
    hour_end = hour_start + minutes_interval(60)
    overlap_seconds = seconds_between(
        greatest(start, hour_start), least("end", hour_end)
    )
    covered_seconds = F.sum(overlap_seconds).over(
        Window.partitionBy("site_id", "hour_start")
    )
    return (
        hold_intervals.withColumn(
            "hour_start",
            explode(array("first_hour", col("first_hour") + minutes_interval(60))),
        )
        .filter(hour_start < col("end"))
        .select(
            *VOLUME_KEY,
            "hour_start",
            (overlap_seconds.cast("double") / 3600).alias("hours"),
            (covered_seconds.cast("double") / 60).alias("covered_minutes"),
        )
    )


def compute_hourly_depths(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compute rain depth per gate and clock hour, without filling or scaling for scan gaps."""
    hold_durations = materialize(
        selected_sweeps.select(*SWEEP_KEY).join(
            compute_hold_durations(selected_sweeps), VOLUME_KEY
        ),
        "held-time",
    )
    return (
        rain_points(gates, hold_durations, settings)
        .groupBy("site_id", "hour_start", "ray_idx", "gate_idx")
        .agg(
            F.sum(col(RATE) * col("hours")).alias("depth_mm"),
            F.max("covered_minutes").alias("covered_minutes"),
        )
        .filter(col("depth_mm") > 0)
    )


def compute_daily_depths(mosaic: DataFrame) -> DataFrame:
    """Compute rain depth per cell and day, with a month-to-date running total."""
    month_to_date_window = Window.partitionBy(
        *CELL_KEY, trunc("rain_date", "month")
    ).orderBy("rain_date")
    return (
        mosaic.groupBy(to_date("slot_start").alias("rain_date"), *CELL_KEY)
        .agg(
            count("*").alias("slots"),
            count_if(col("rate") >= WET_RATE).alias("wet_slots"),
            F.sum(col("rate") / SLOTS_PER_HOUR).alias("depth_mm"),
        )
        .withColumn("month_to_date_mm", F.sum("depth_mm").over(month_to_date_window))
    )


def compute_yearly_peak_depths(
    mosaic: DataFrame, durations_minutes: Sequence[int] = DESIGN_DURATIONS_MINUTES
) -> DataFrame:
    """Compute the maximum rolling depth per cell, duration and year in which the window ends."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("second")
    rolling_depths = [
        F.sum(col("rate") / SLOTS_PER_HOUR)
        .over(cell_window.rangeBetween(1 - 60 * duration, 0))
        .alias(f"in_{duration}")
        for duration in durations_minutes
    ]
    peaks = [
        struct(
            lit(duration).alias("duration_minutes"),
            F.max(f"in_{duration}").alias("max_depth_mm"),
        )
        for duration in durations_minutes
    ]
    return (
        mosaic.withColumn("second", epoch_seconds("slot_start"))
        .select(*CELL_KEY, year("slot_start").alias("rain_year"), *rolling_depths)
        .groupBy(*CELL_KEY, "rain_year")
        .agg(array(*peaks).alias("peaks"))
        .select(*CELL_KEY, "rain_year", inline("peaks"))
        .filter(col("max_depth_mm") >= MIN_PEAK_DEPTH_MM)
    )


def split_into_events(mosaic: DataFrame) -> DataFrame:
    """Sessionize each cell's wet slots into events, with depth, peak rate and preceding gap."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("slot_start")
    event_cutoff = lag("slot_start").over(cell_window) + minutes_interval(
        MAX_EVENT_STEP_MINUTES
    )
    events = (
        mosaic.filter(col("rate") >= WET_RATE)
        .withColumn("opens", when(col("slot_start") <= event_cutoff, 0).otherwise(1))
        .withColumn("event", F.sum("opens").over(cell_window))
        .groupBy(*CELL_KEY, "event")
        .agg(
            F.min("slot_start").alias("event_start"),
            (F.max("slot_start") + minutes_interval(SLOT_MINUTES)).alias("event_end"),
            count("*").alias("wet_slots"),
            F.sum(col("rate") / SLOTS_PER_HOUR).alias("depth_mm"),
            F.max("rate").alias("peak_rate"),
        )
    )
    previous_end = lag("event_end").over(Window.partitionBy(*CELL_KEY).orderBy("event"))
    gap_minutes = (seconds_between(previous_end, "event_start") / 60).cast("bigint")
    return events.withColumn("minutes_since_previous", gap_minutes).drop("event")
