"""Incremental gauge reading load for duplicates and corrections. Each run commits in one swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from echofall.operators.gauges import (
    READING_KEY,
    is_valid_reading,
    get_latest_valid_readings,
)
from echofall.operators.partitioning import split_by_arrival
from echofall.sources.tables import SCHEMAS, read_table
from echofall.storage.partitions import (
    PartitionedTable,
    partition_by_day,
    partition_by_month,
)
from echofall.storage.scratch import materialize, resolve_output_dir
from echofall.storage.swap import swapping

MESSAGES = PartitionedTable(
    "messages", SCHEMAS["gauge_readings"], partition_by_day("period_start")
)
READINGS = PartitionedTable(
    "readings",
    """gauge_id bigint, period_start timestamp_ntz, reading_id bigint, rain_mm double,
    versions bigint""",
    partition_by_day("period_start"),
)
QUARANTINED_MESSAGES = PartitionedTable(
    "quarantine",
    f"{SCHEMAS['gauge_readings']}, reason string",
    partition_by_month("received_at"),
)


def _find_invalid_messages(messages: DataFrame, gauges: DataFrame) -> DataFrame:
    reason = when(col("is_listed").isNull(), "unknown_gauge")
    reason = reason.when(~is_valid_reading(), "bad_value")
    known_gauges = gauges.select("gauge_id", lit(True).alias("is_listed"))
    validated = messages.join(known_gauges, "gauge_id", "left").withColumn(
        "reason", reason
    )
    return validated.filter(col("reason").isNotNull())


def merge_gauge_messages(messages: DataFrame, gauges: DataFrame, folder: str) -> None:
    """Apply unprocessed messages to the stored readings as inserts, updates and deletes."""
    spark = messages.sparkSession
    with swapping(spark, folder) as swap:
        processed = MESSAGES.read(spark, folder, MESSAGES.partitions_of(messages))
        incoming = materialize(
            messages.distinct().join(processed, "reading_id", "anti"), "messages"
        )
        if incoming.isEmpty():
            return
        MESSAGES.append(swap, incoming)
        QUARANTINED_MESSAGES.append(swap, _find_invalid_messages(incoming, gauges))
        history = processed.join(incoming, READING_KEY, "semi").unionByName(incoming)
        READINGS.upsert(
            swap,
            get_latest_valid_readings(history, gauges),
            READING_KEY,
            outdated=incoming,
        )


def gauge_readings_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Merge duplicate, late and corrected gauge messages into one reading per gauge and period."""
    folder = f"{resolve_output_dir(spark, output_dir)}/gauge_store"
    gauges = read_table(spark, data_dir, "gauges")
    for batch in split_by_arrival(read_table(spark, data_dir, "gauge_readings"), runs):
        merge_gauge_messages(batch, gauges, folder)
    return READINGS.read(spark, folder)
