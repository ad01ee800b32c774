"""Row numbering and next-row lookups that avoid sorting a whole table or group in one task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    to_date,
)

from echofall.storage.scratch import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


def assign_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered from 1 and the total row count. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. The sorted rows are materialized first, because range bounds come from a
    sample and would differ if the sort were recomputed.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    position = col("_id").bitwiseAND(2**_POSITION_BITS - 1)
    # Collects only one count per shuffle partition.
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return sorted_df.select(
        *df.columns, (offset + position + 1).alias(output_col)
    ), sum(sizes.values())


def with_next_volume_time(volumes: DataFrame) -> DataFrame:
    """Return each distinct ``site_id`` and ``volume_time`` with the site's ``next_time``, or null.

    Scans are windowed by site and day, and only daily aggregates are windowed by site, so a radar's
    full history is never sorted in one task.
    """
    scans = volumes.select(
        "site_id", "volume_time", to_date("volume_time").alias("day")
    )
    scans = scans.distinct()
    site_window = Window.partitionBy("site_id").orderBy("day")
    next_day_starts = (
        scans.groupBy("site_id", "day")
        .agg(F.min("volume_time").alias("first_time"))
        .select(
            "site_id",
            "day",
            lead("first_time").over(site_window).alias("next_day_time"),
        )
    )
    day_window = Window.partitionBy("site_id", "day").orderBy("volume_time")
    next_time = coalesce(lead("volume_time").over(day_window), "next_day_time")
    return scans.join(next_day_starts, ["site_id", "day"]).select(
        "site_id", "volume_time", next_time.alias("next_time")
    )
