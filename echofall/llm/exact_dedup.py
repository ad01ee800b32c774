"""Sort-based exact deduplication on the full text, using only DataFrame functions.

The normalised texts are range-partitioned on sampled boundaries. Each partition is sorted bytewise,
spilling as needed, and a row starts a new run if its bytes differ from the previous row's. Equality
is never decided by a hash.

Boundaries include the document id as a tiebreaker, so a very large duplicate group is spread over
many partitions. The first row of each run that touches a boundary is then compared in full with
those of the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    lag,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from echofall.llm.expressions import bind_once, lower_ascii, or_empty
from echofall.llm.ranges import RangePartitioner
from echofall.storage.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ID_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_BOUNDARY_PREFIX_BYTES = 32


def _to_boundary_key(content: Column) -> Column:
    """Build the compact key that represents a text in a range boundary: its prefix and digest."""
    prefix = substring(content, 1, _BOUNDARY_PREFIX_BYTES)
    return struct(prefix.alias("lead"), sha2(content, 256).alias("digest"))


def _sort_into_runs(
    df: DataFrame, id_order: Column, normalise: Normaliser
) -> DataFrame:
    """Assign each row a ``range`` partition and a ``run`` of equal texts within it.

    ``border_content`` is set on the first row of a run that may continue in another partition.
    """
    content = normalise(or_empty("text")).cast("binary")
    partitioner = RangePartitioner.sampled(
        df, struct(bind_once(content, _to_boundary_key).alias("abridged"), "doc_id")
    )
    content_window = Window.partitionBy("range").orderBy("content", id_order)
    partitioned_df = partitioner.deal(df).withColumn("content", content)
    partitioned_df = partitioned_df.withColumns(
        {
            "leads": ~lag("content").over(content_window).eqNullSafe(col("content")),
            "place": row_number().over(content_window),
            "abridged": _to_boundary_key(col("content")),
        }
    )
    boundary_keys = (
        get(partitioner.splitters, col("range") - offset)["abridged"]
        for offset in (1, 0)
    )
    starts_boundary_run = col("leads") & col("abridged").isin(*boundary_keys)
    runs_df = partitioned_df.select(
        "doc_id",
        "row",
        "range",
        "leads",
        count_if("leads")
        .over(Window.partitionBy("range").orderBy("place"))
        .alias("run"),
        col("abridged.digest").alias("text_sha256"),
        when(starts_boundary_run, col("content")).alias("border_content"),
    )
    run_window = Window.partitionBy("range", "run")
    first_doc_id = F.max(when(col("leads"), col("doc_id")))
    return runs_df.withColumns(
        {
            "leader": first_doc_id.over(run_window),
            "run_size": count("*").over(run_window),
        }
    )


def _group_duplicates(
    documents_df: DataFrame,
    passthrough: Column,
    keep: KeepPolicy,
    normalise: Normaliser,
) -> DataFrame:
    id_order = _ID_ORDERS[keep]("doc_id")
    input_df = documents_df.select("doc_id", "text", passthrough.alias("row"))
    runs_df = materialize(_sort_into_runs(input_df, id_order, normalise), "runs")

    content_window = Window.partitionBy("border_content")
    priority_window = content_window.orderBy(id_order, "range")
    # At most two rows per range partition, so this is small enough to broadcast.
    boundary_runs_df = runs_df.filter(col("border_content").isNotNull()).select(
        "range",
        "run",
        first("doc_id").over(priority_window).alias("overall_leader"),
        F.sum("run_size").over(content_window).alias("overall_size"),
        (row_number().over(priority_window) == 1).alias("leads_overall"),
    )
    return runs_df.join(broadcast(boundary_runs_df), ["range", "run"], "left").select(
        "doc_id",
        coalesce("overall_leader", "leader").alias("keep_id"),
        coalesce("overall_size", "run_size").alias("group_size"),
        (col("leads") & coalesce("leads_overall", lit(True))).alias("kept"),
        "text_sha256",
        "row",
    )


def mark_exact_duplicates(
    documents_df: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = lower_ascii,
) -> DataFrame:
    """Annotate each ``doc_id, text`` row with the row to keep from its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    normalised text. A null text is treated as empty. Exactly one row per group is kept: the one with
    the smallest or largest id, with ties broken arbitrarily. A row with a null id is kept only if
    every id in its group is null. Texts of any length are compared in full, and empty input gives
    empty output.
    """
    return _group_duplicates(documents_df, lit(0), keep, normalise).drop("row")


def drop_exact_duplicates(
    documents_df: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = lower_ascii,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their columns unchanged."""
    return (
        _group_duplicates(documents_df, struct("*"), keep, normalise)
        .filter("kept")
        .select("row.*")
    )
