"""Scratch space in the cluster's shared directory, where results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from echofall.storage import files

SHARED_DIR_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="echofall-")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_KEY} to a folder that all executors can reach"
        )
    return shared_dir or _get_local_temp_dir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    return files.create_temp_dir(spark, get_shared_dir(spark), f"echofall-{label}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch directory if the caller only needs the job's result."""
    return output_dir or create_scratch_dir(spark, "output")


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, using the ``spark`` session if given.

    This truncates the lineage and gives Spark accurate size statistics for broadcast decisions.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on context exit, as long-running streams require.

    The rows are read back in ``spark`` because a stream's own session disables adaptive execution.
    """
    with files.passing_folder(
        spark, get_shared_dir(spark), f"echofall-{label}"
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
