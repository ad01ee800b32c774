"""Write stateful streaming results to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echofall.functions.times import utc_to_timestamp
from echofall.session import filled_in
from echofall.storage.partitions import PartitionedTable
from echofall.storage.scratch import materialized
from echofall.storage.swap import Swap, swapping

# Event-time column that Spark uses to evict state. It must be part of every state key.
EVENT_TIME = "event_time"

# Use RocksDB to keep state off the heap, and checkpoint only the changes from each batch.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_event_time(
    stream_df: DataFrame, time_col: str, horizon: str | None
) -> DataFrame:
    """Add ``EVENT_TIME`` from ``time_col``, with a watermark delay of ``horizon`` if given."""
    event_time_df = stream_df.withColumn(EVENT_TIME, utc_to_timestamp(time_col))
    return (
        event_time_df.withWatermark(EVENT_TIME, horizon) if horizon else event_time_df
    )


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key`` and its ``EVENT_TIME`` column."""
    return stream_df.dropDuplicates([*key, EVENT_TIME])


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered every ``interval`` or with ``availableNow`` if unset.

    The last micro-batch may be replayed after a restart. The checkpoint is stored in ``folder`` so
    that it is retained or deleted together with the output.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with filled_in(stream_df.sparkSession, _LARGE_STATE_CONF):
        return writer.start(
            outputMode=output_mode, checkpointLocation=f"{folder}/_checkpoint"
        )


@dataclass(frozen=True)
class StreamingProduct:
    """An output table, the streaming transformation that computes its changes, and their writer.

    ``changes`` takes the ray stream and the watermark delay. ``store`` must be idempotent.
    """

    table: PartitionedTable
    changes: Callable[[DataFrame, str | None], DataFrame]
    store: Callable[[Swap, DataFrame], None]
    mode: str = "update"

    def start(
        self,
        rays: DataFrame,
        folder: str,
        interval: str | None = None,
        horizon: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in ``folder`` if one exists.

        ``horizon`` is the watermark delay, e.g. ``"7 days"``. State older than the watermark is
        evicted and rows that arrive behind it are dropped. If unset, no row is dropped as late.
        """
        spark = rays.sparkSession

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with materialized(spark, batch_df, "changes") as changes, swapping(
                spark, folder
            ) as swap:
                self.store(swap, changes)

        return start_foreach_batch(
            self.changes(rays, horizon), process_batch, folder, interval, self.mode
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
        return self.table.read(spark, folder)

    def catch_up(self, rays: DataFrame, folder: str) -> DataFrame:
        """Process all currently available input and return the output table."""
        self.start(rays, folder).awaitTermination()
        return self.read(rays.sparkSession, folder)
