"""Tables with partition-level updates, stored as plain Parquet so that any tool can read them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit
from pyspark.sql.types import StructType

from echofall.operators.partitioning import get_shuffle_partitions
from echofall.session import filled_in
from echofall.storage import files
from echofall.storage.swap import Swap

SITE_BUCKETS = 16

# By default Spark lists each directory in its own task, whose overhead exceeds the listing time.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def partition_by_hour(time_col: str) -> dict[str, str]:
    """Return a partition spec for the date and hour of a timestamp column."""
    return {"hour": f"replace(left(string({time_col}), 13), ' ', 'T')"}


def partition_by_day(time_col: str) -> dict[str, str]:
    """Return a partition spec for the date of a timestamp column."""
    return {"day": f"to_date({time_col})"}


def partition_by_month(time_col: str) -> dict[str, str]:
    """Return a partition spec for the month of a nullable timestamp column."""
    return {"month": f"coalesce(left(string({time_col}), 7), 'unknown')"}


# Bucketing by site limits how much data from other radars is rewritten when one radar changes.
DATE_SITE_PARTITIONING = {
    "volume_date": "to_date(volume_time)",
    "site_bucket": f"pmod(xxhash64(site_id), {SITE_BUCKETS})",
}


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``<folder>/<name>.parquet``, with partition columns defined by SQL expressions.

    Partitions are identified by their path relative to ``folder``, so values must be path-safe.
    """

    name: str
    schema: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def root(self) -> str:
        return f"{self.name}.parquet"

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition paths for ``df``. They are time ranges, so the list is small."""
        segments = (
            concat(lit(f"{name}="), F.expr(expr))
            for name, expr in self.partition_by.items()
        )
        paths = df.select(concat_ws("/", lit(self.root), *segments)).distinct()
        return [path for (path,) in paths.collect()]

    def read(
        self, spark: SparkSession, folder: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the schema's columns from the whole table, or scan only the given partitions."""
        requested = [self.root] if partitions is None else partitions
        paths = [
            f"{folder}/{path}"
            for path in sorted(files.find_existing_paths(spark, folder, requested))
        ]
        schema = StructType.fromDDL(self.schema)
        if paths:
            with filled_in(
                spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
            ):
                return spark.read.schema(schema).parquet(*paths).select(*schema.names)
        # limit(0) tells the optimizer this is empty, so it can eliminate joins and unions with it.
        return spark.createDataFrame([], schema).limit(0)

    def append(self, swap: Swap, df: DataFrame, arranged: bool = False) -> None:
        """Append rows. Set ``arranged`` if ``df`` is already partitioned for the write."""
        partition_cols = [
            F.expr(expr).alias(name) for name, expr in self.partition_by.items()
        ]
        df = df.select(*StructType.fromDDL(self.schema).names, *partition_cols)
        df = df if arranged else df.hint("rebalance", *self.partition_by)
        writer = df.write.options(**self.file_options)
        writer.parquet(swap.draft(self.root), "append", list(self.partition_by))

    def replace(
        self,
        swap: Swap,
        partitions: Sequence[str],
        df: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``; a partition with no new rows is emptied.

        Every file has a fixed write overhead, so writes to many partitions are spread over many
        tasks. Rebalancing only considers size and would coalesce all small ones into one task.
        """
        if not partitions:
            return
        swap.retire(partitions)
        if (
            not arranged
            and len(partitions) > swap.spark.sparkContext.defaultParallelism
        ):
            num_tasks = min(len(partitions), get_shuffle_partitions(swap.spark))
            df = df.repartition(num_tasks, *map(F.expr, self.partition_by.values()))
            arranged = True
        self.append(swap, df, arranged)

    def upsert(
        self,
        swap: Swap,
        df: DataFrame,
        key: Sequence[str],
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows whose key is in ``outdated`` (default: ``df``).

        New rows must belong to the same partitions as the keys they replace.
        """
        outdated = df if outdated is None else outdated
        partitions = self.partitions_of(outdated)
        existing_df = self.read(swap.spark, swap.folder, partitions)
        unchanged_df = existing_df.join(outdated.select(*key), list(key), "anti")
        self.replace(
            swap, partitions, unchanged_df.unionByName(df.select(*existing_df.columns))
        )
