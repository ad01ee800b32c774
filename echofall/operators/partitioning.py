"""Partitioning helpers: size estimates, task counts and backlog batching."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from echofall.session import clone_session

# Compact rows grow about 100x when exploded, so the input per task is kept small.
_COMPACT_BYTES_PER_TASK = 1 << 20

# Number of gates a task can sort or aggregate within a few hundred MB.
GATES_PER_TASK = 1_500_000

# Shuffled partial aggregates take 10-20x their compressed size in a task's hash tables.
_SHUFFLED_BYTES_PER_TASK = 8 << 20
_MIN_SPLIT_BYTES = 64 << 10
_MAX_SPLIT_BYTES = 32 << 20
_FILES_PER_SPLIT = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans but far too high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work not reflected in input size, such as opening files."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(compact_df: DataFrame) -> int:
    """Estimate the number of tasks needed to explode compact rows.

    The count is capped at the shuffle partition count, but is never below the default parallelism.
    Adaptive query execution coalesces partitions by their size *before* an explode, so an explicit
    count keeps the expensive downstream work parallel.
    """
    spark = compact_df.sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = min(
        estimate_size_bytes(compact_df) // _COMPACT_BYTES_PER_TASK, max_tasks
    )
    return max(target_tasks, spark.sparkContext.defaultParallelism)


def estimate_tasks_for_gates(spark: SparkSession, gates: float) -> int:
    """Estimate the task count for a number of gates, avoiding spills and idle cores."""
    return max(math.ceil(gates / GATES_PER_TASK), spark.sparkContext.defaultParallelism)


def estimate_tasks_for_sweeps(sweeps: DataFrame) -> int:
    """Estimate the task count from the sweeps' declared gate counts. Triggers a small Spark job."""
    (total_gates,) = sweeps.agg(
        F.sum(col("num_rays").cast("double") * col("num_gates"))
    ).first()
    return estimate_tasks_for_gates(sweeps.sparkSession, total_gates or 0)


def create_gate_scan_session(gates: DataFrame) -> SparkSession:
    """Clone the stored gates' session, tuned so that task count scales with the number of gates.

    Spark sizes input splits by compressed bytes, and gates compress so well that a default split
    holds tens of millions. Aggregating that many by ray or grid cell takes gigabytes of memory.
    """
    spark = gates.sparkSession
    num_tasks = estimate_tasks_for_gates(spark, gates.count())
    split_bytes = min(
        max(estimate_size_bytes(gates) // num_tasks, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // _FILES_PER_SPLIT,
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    return clone_session(spark, conf)


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog by ``received_at`` into batches of roughly equal size, oldest first."""
    received_at = col("received_at")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(percentile_approx(received_at, fractions).cast("array<string>")).first()[
            0
        ]
        or []
    )
    bounds = [lit(quantile).cast("timestamp_ntz") for quantile in quantiles[:-1]]
    lower_filters = [lit(True), *(received_at > bound for bound in bounds)]
    upper_filters = [*(received_at <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
