"""Track the latest low-elevation ray per radar and bearing for the live rain map.

The state and the table are bounded at one row per radar and bearing, so no watermark is needed.
Duplicate rays do not change the result, so no deduplication state is needed either.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, max_by, struct

from echofall.operators.rays import CODE_COLUMNS
from echofall.storage.partitions import PartitionedTable
from echofall.streaming.product import StreamingProduct
from echofall.streaming.ray_rain import gate_rain_rates, filter_low_elevation_rays
from echofall.streaming.replay import replay_rays

_BEARING_KEY = ["site_id", "ray_idx"]
_LATEST_PICTURE_TABLE = PartitionedTable(
    "latest_picture",
    """site_id string, ray_idx int, volume_time timestamp_ntz, sweep_number int,
    ray_time timestamp_ntz, rates array<double>""",
)


def _get_latest_rays(rays: DataFrame, _horizon: str | None) -> DataFrame:
    recency_key = struct("ray_time", "volume_time", -col("sweep_number").cast("bigint"))
    ray_struct = struct("volume_time", "sweep_number", "ray_time", *CODE_COLUMNS)
    return (
        filter_low_elevation_rays(rays)
        .filter(array_size("codes") > 0)
        .groupBy(*_BEARING_KEY)
        .agg(max_by(ray_struct, recency_key).alias("newest"))
        .select(*_BEARING_KEY, "newest.*")
        .withColumn("rates", gate_rain_rates())
        .drop(*CODE_COLUMNS)
    )


LATEST_PICTURE = StreamingProduct(
    _LATEST_PICTURE_TABLE,
    _get_latest_rays,
    partial(_LATEST_PICTURE_TABLE.upsert, key=_BEARING_KEY),
)


def stream_latest_picture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest low-elevation ray per radar and bearing, ignoring late-arriving older rays."""
    return replay_rays(LATEST_PICTURE, spark, data_dir, output_dir)
