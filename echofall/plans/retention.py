"""Retention jobs that prune a gate table's expired date partitions to the sweeps rainfall needs.

Each run commits in a single swap, which replaces the partitions and appends the removed gate counts
to ``removed_gates.parquet`` next to the table. No files are deleted: the original partitions move
to ``_replaced/``, also next to the table, and the owner must clear that folder to reclaim storage.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, to_date, zeroifnull

from echofall.columns import REFLECTIVITY_MOMENT, SWEEP_KEY
from echofall.operators.gate_tables import daily_extents
from echofall.operators.surface import (
    select_lowest_sweeps,
    filter_to_sweeps,
    filter_reflectivity,
)
from echofall.sinks import archive as published
from echofall.sinks.parquet import (
    GATE_PARTITIONS,
    described,
    read_gate_table,
    write_gate_table,
)
from echofall.sources.tables import read_table
from echofall.storage import files
from echofall.storage.catalog import TableDefinition, register_table
from echofall.storage.partitions import PartitionedTable
from echofall.storage.scratch import materialize
from echofall.storage.swap import Swap, swapping

log = logging.getLogger(__name__)

MAX_AGE_DAYS = 90

_RETENTION_KEY = ["site_id", *GATE_PARTITIONS]
_REMOVED_GATES = PartitionedTable(
    "removed_gates",
    "site_id string, volume_date date, moment string, removed_gates bigint",
)
_DATE_PARTITION_PREFIX = "volume_date="
# The marker file is stored inside the date partition, so a republished partition is pruned again.
_PRUNED_MARKER_FILE = "_thinned.json"


def _find_days_to_prune(spark: SparkSession, path: str, cutoff: date) -> list[date]:
    partition_names = files.list_names(spark, path, _DATE_PARTITION_PREFIX)
    days = (
        date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
        for name in partition_names
    )
    expired_days = (day for day in days if day < cutoff)
    return [
        day
        for day in expired_days
        if not files.exists(
            spark, f"{path}/{_DATE_PARTITION_PREFIX}{day}/{_PRUNED_MARKER_FILE}"
        )
    ]


def _rewrite_day_partitions(
    swap: Swap, table: str, retained_sweeps: DataFrame, days: list[date]
) -> None:
    """Rewrite date partitions with only the retained sweeps, preserving schema and bucketing."""
    spark, path = swap.spark, f"{swap.folder}/{table}"
    table_definition = TableDefinition.of(spark, path)
    gates = (
        table_definition.read(spark, path)
        if table_definition
        else read_gate_table(spark, path)
    )
    retained_gates = filter_to_sweeps(
        filter_reflectivity(gates.filter(col("volume_date").isin(days))),
        retained_sweeps,
    )
    if table_definition:
        retained_gates = published.with_file_columns(
            retained_gates, table_definition.buckets
        )
        retained_gates = retained_gates.hint("rebalance", *published.FILE_COLUMNS)
        table_definition.write(
            retained_gates.select(*map(described, gates.columns)), swap.draft(table)
        )
    else:
        write_gate_table(
            retained_gates.hint("rebalance", *GATE_PARTITIONS), swap.draft(table)
        )
    swap.retire(f"{table}/{_DATE_PARTITION_PREFIX}{day}" for day in days)


def _prune_days(swap: Swap, table: str, sweeps: DataFrame, days: list[date]) -> None:
    """Record removed gate counts, rewrite affected partitions and mark all remaining as pruned."""
    spark = swap.spark
    retained_sweeps = select_lowest_sweeps(sweeps).select(
        *SWEEP_KEY, lit(REFLECTIVITY_MOMENT).alias("moment")
    )
    removed_counts = materialize(
        read_gate_table(spark, f"{swap.folder}/{table}")
        .filter(col("volume_date").isin(days))
        .groupBy(*SWEEP_KEY, *GATE_PARTITIONS)
        .count()
        .join(retained_sweeps, retained_sweeps.columns, "anti")
        .groupBy(*_RETENTION_KEY)
        .agg(F.sum("count").alias("removed_gates")),
        "removed-gates",
    )
    _REMOVED_GATES.append(swap, removed_counts)
    affected_days = [
        day for (day,) in removed_counts.select("volume_date").distinct().collect()
    ]
    _rewrite_day_partitions(swap, table, retained_sweeps, affected_days)
    for day in days:
        staging_path = swap.draft(f"{table}/{_DATE_PARTITION_PREFIX}{day}")
        if day not in affected_days or files.exists(spark, staging_path):
            files.write_json(
                spark,
                f"{staging_path}/{_PRUNED_MARKER_FILE}",
                {"lost_gates": day in affected_days},
            )
    log.info(
        "Thinning %d days, whose full copies go to %s/_replaced",
        len(affected_days),
        swap.folder,
    )


def _build_retention_report(
    gates: DataFrame, removed_counts: DataFrame, cutoff: date | None
) -> DataFrame:
    count_columns = ("removed_gates", "sweeps", "gates", "valid_gates")
    is_expired = col("volume_date") < cutoff if cutoff else lit(False)
    return (
        daily_extents(gates)
        .unionByName(removed_counts, allowMissingColumns=True)
        .groupBy(*_RETENTION_KEY)
        .agg(
            is_expired.alias("aged"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.max("max_dbz").alias("max_dbz"),
        )
    )


def prune_gate_table(
    path: str, sweeps: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Keep only each volume's lowest reflectivity sweep in a gate table's expired date partitions.

    A partition is expired if its date is more than ``max_age_days`` before the latest volume date
    in ``sweeps``. If ``sweeps`` is empty, nothing expires. Recent or already pruned partitions are
    not rewritten.

    Returns one row per site, date and moment currently or previously in the table: whether it has
    expired (``aged``), cumulative ``removed_gates`` across all runs, and the counts and maximum
    value of the remaining data.
    """
    if max_age_days < 0:
        raise ValueError(f"max_age_days must not be negative, but is {max_age_days}")
    spark = sweeps.sparkSession
    folder, _, table = files.qualify_path(spark, path).rpartition("/")
    (cutoff,) = sweeps.agg(
        date_sub(to_date(F.max("volume_time")), max_age_days)
    ).first()
    with swapping(spark, folder) as swap:
        files.require_path(spark, path, "gate table")
        if cutoff and (days := _find_days_to_prune(spark, path, cutoff)):
            _prune_days(swap, table, sweeps, days)
    register_table(spark, path)
    return _build_retention_report(
        read_gate_table(spark, path), _REMOVED_GATES.read(spark, folder), cutoff
    )


def thin_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Prune the expired volumes of a published archive to their lowest reflectivity sweep.

    The archive is located in ``output_dir``. The sweeps table in ``data_dir`` determines what is
    retained, so it must list every sweep in the archive, as the archive's own sweeps table does.
    """
    sweeps = read_table(spark, data_dir, "sweeps")
    return prune_gate_table(f"{output_dir}/{published.GATES}", sweeps, max_age_days)
