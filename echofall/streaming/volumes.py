"""Streaming products that aggregate rays by sweep and volume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    collect_set,
    count,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from echofall.columns import RAY_KEY, SWEEP_KEY, VOLUME_KEY
from echofall.functions.times import minutes_interval
from echofall.operators.surface import filter_reflectivity, sweep_angle
from echofall.storage.partitions import PartitionedTable, partition_by_hour
from echofall.storage.swap import Swap
from echofall.streaming.product import (
    EVENT_TIME,
    StreamingProduct,
    deduplicate_stream,
    with_event_time,
)
from echofall.streaming.ray_rain import TOTALS_SCHEMA, tally, rain_total_aggregates
from echofall.streaming.replay import replay_rays

LATE_THRESHOLD_MINUTES = 10

_SWEEP_KEY_DDL = "site_id string, volume_time timestamp_ntz, sweep_number int"
_VOLUME_RAINFALL_TABLE = PartitionedTable(
    "volume_rainfall",
    f"{_SWEEP_KEY_DDL}, elevation_angle double, rays bigint, {TOTALS_SCHEMA}",
    partition_by_hour("volume_time"),
)
_SWEEP_ASSEMBLY_TABLE = PartitionedTable(
    "sweep_assembly",
    f"""{_SWEEP_KEY_DDL}, rays bigint, expected_rays int, missing_rays array<int>, short_rays bigint,
    late_rays bigint, completed_at timestamp_ntz""",
    partition_by_hour("volume_time"),
)


def _aggregate_sweep_rainfall(rays: DataFrame, horizon: str | None) -> DataFrame:
    ray_stats = tally(filter_reflectivity(rays), sweep_angle().alias("elevation_angle"))
    return (
        deduplicate_stream(with_event_time(ray_stats, "volume_time", horizon), RAY_KEY)
        .groupBy(*SWEEP_KEY, EVENT_TIME)
        .agg(
            F.min("elevation_angle").alias("elevation_angle"),
            count("*").alias("rays"),
            *rain_total_aggregates(),
        )
    )


def _upsert_lowest_sweeps(swap: Swap, changed: DataFrame) -> None:
    """Upsert the lowest-elevation sweep of each volume.

    A sweep's angle can only decrease, so only a changed sweep can replace the stored one.
    """
    partitions = _VOLUME_RAINFALL_TABLE.partitions_of(changed)
    existing_df = _VOLUME_RAINFALL_TABLE.read(swap.spark, swap.folder, partitions)
    sort_key = struct("elevation_angle", "sweep_number", -col("rays"))
    lowest_sweeps = (
        existing_df.unionByName(changed.select(*existing_df.columns))
        .groupBy(*VOLUME_KEY)
        .agg(min_by(struct(*existing_df.columns), sort_key).alias("sweep"))
    )
    _VOLUME_RAINFALL_TABLE.replace(swap, partitions, lowest_sweeps.select("sweep.*"))


VOLUME_RAINFALL = StreamingProduct(
    _VOLUME_RAINFALL_TABLE, _aggregate_sweep_rainfall, _upsert_lowest_sweeps
)


def _assemble_sweeps(rays: DataFrame, horizon: str | None) -> DataFrame:
    """Compute completeness and lateness metrics for each sweep.

    The state holds sets of ray indices, so duplicate rays are not counted twice.
    """

    def count_distinct_rays(condition: Column) -> Column:
        return array_size(collect_set(when(condition, col("ray_idx")))).cast("bigint")

    is_short = col("codes").isNull() | (array_size("codes") < col("num_gates"))
    is_late = col("received_at") > col("ray_time") + minutes_interval(
        LATE_THRESHOLD_MINUTES
    )
    received_indices = collect_set("ray_idx")
    num_rays = F.max("num_rays")
    expected_indices = when(num_rays > 0, sequence(lit(0), num_rays - 1)).otherwise(
        array()
    )
    missing_indices = array_except(expected_indices, received_indices)
    return (
        with_event_time(rays, "volume_time", horizon)
        .groupBy(*SWEEP_KEY, EVENT_TIME)
        .agg(
            array_size(received_indices).cast("bigint").alias("rays"),
            num_rays.alias("expected_rays"),
            missing_indices.alias("missing_rays"),
            count_distinct_rays(is_short).alias("short_rays"),
            count_distinct_rays(is_late).alias("late_rays"),
            when(array_size(missing_indices) == 0, F.max("received_at")).alias(
                "completed_at"
            ),
        )
    )


SWEEP_ASSEMBLY = StreamingProduct(
    _SWEEP_ASSEMBLY_TABLE,
    _assemble_sweeps,
    partial(_SWEEP_ASSEMBLY_TABLE.upsert, key=SWEEP_KEY),
)


def stream_volume_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each volume's rainfall summary from the lowest sweep received so far."""
    return replay_rays(VOLUME_RAINFALL, spark, data_dir, output_dir)


def stream_sweep_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble sweeps from out-of-order rays and report missing, truncated and late rays."""
    return replay_rays(SWEEP_ASSEMBLY, spark, data_dir, output_dir)
