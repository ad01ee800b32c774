"""Fixity audit of replicated WARC files using Merkle trees.

The leaves of a file's tree are its record digests. Records that start in the same offset range are
hashed into one node, and adjacent ranges are merged level by level up to the root. Nodes are keyed
by byte offset rather than record index, so the trees stay aligned across replicas even when one of
them has lost records. The audit compares the roots, then descends only into mismatched nodes.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    rank,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from echofall.llm.warc import scan_records
from echofall.storage import files
from echofall.storage.scratch import materialize
from echofall.storage.worker_files import open_file_system

_READ_AHEAD_BYTES = 1 << 20
_LEAVES_PER_BATCH = 10_000
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "range_digest": pa.string(),
        "is_readable": pa.bool_(),
        "is_verified": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_VISIBLE_WARC_PATTERN = r"\A(?!(.*/)?[._]).*\.warc(\.gz)?\z"
_NODE_KEY = ["file_name", "offset"]


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for replica in (row for batch in batches for row in batch.to_pylist()):
        file_system, root = open_file_system(replica["folder"])
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        file_names = [entry.path[len(root) + 1 :] for entry in entries if entry.is_file]
        columns = {
            name: pa.repeat(value, len(file_names)) for name, value in replica.items()
        }
        yield pa.record_batch(
            {**columns, "file_name": pa.array(file_names, pa.string())}
        )


def list_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return ``replica``, ``file_name`` and ``path`` for the WARC files under each replica folder.

    Listing runs on the executors. Empty files are included; hidden files and folders are skipped.
    """
    paths = [
        files.qualify_path(
            spark, files.require_path(spark, folder, f"replica {replica}")
        )
        for replica, folder in folders.items()
    ]
    index = col("id").cast("int")
    return (
        spark.range(len(paths), numPartitions=len(paths))
        .select(
            lit(list(folders))[index].alias("replica"),
            lit(paths)[index].alias("folder"),
        )
        .mapInArrow(_list_files, "replica string, folder string, file_name string")
        .where(col("file_name").rlike(_VISIBLE_WARC_PATTERN))
        .select(
            "replica", "file_name", concat_ws("/", "folder", "file_name").alias("path")
        )
    )


def _add_range_digests(records: Iterator[dict], range_bytes: int) -> Iterator[dict]:
    """Yield a file's records, adding each offset range's digest to its first record."""
    for _, (first, *rest) in groupby(
        records, lambda record: record["offset"] // range_bytes
    ):
        children = (
            record["offset"].to_bytes(8) + record["digest"] for record in (first, *rest)
        )
        yield first | {"range_digest": hashlib.sha256(b"".join(children)).hexdigest()}
        yield from rest


def _hash_records(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_row in batch.to_pylist():
            file_system, path = open_file_system(file_row["path"])
            with io.BufferedReader(
                file_system.open_input_file(path), _READ_AHEAD_BYTES
            ) as stream:
                records = scan_records(stream, path.endswith(".gz"))
                leaves = (
                    file_row | leaf for leaf in _add_range_digests(records, range_bytes)
                )
                while leaf_batch := list(islice(leaves, _LEAVES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(leaf_batch, _LEAF_SCHEMA)


def _range_start(span: int) -> Column:
    return col("offset") - col("offset") % span


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for a set of file copies: the ``leaves``, and ``levels`` keyed by byte span.

    Each node has ``replica``, ``file_name``, ``offset`` (the start of its range) and ``digest``.
    """

    leaves: DataFrame
    levels: dict[int, DataFrame]

    @classmethod
    def build(
        cls, copies: DataFrame, range_bytes: int = 64 << 10, fanout: int = 32
    ) -> MerkleTrees:
        """Stream each file copy once and build its Merkle tree bottom-up.

        The task that reads a file also hashes its ranges, so the leaves are never shuffled.
        """
        num_partitions = int(
            copies.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Partition by path. With replica and file name as the key, Spark would reuse the listing's
        # shuffle and coalesce it into a single task.
        repartitioned = copies.repartition(num_partitions, "path")
        scan = partial(_hash_records, range_bytes=range_bytes)
        leaves = materialize(
            repartitioned.mapInArrow(scan, from_arrow_schema(_LEAF_SCHEMA)), "leaves"
        )
        max_offset = leaves.agg(zeroifnull(F.max("offset"))).first()[0]

        children = sort_array(collect_list(struct("offset", "digest")))
        level_df = leaves.where(col("range_digest").isNotNull()).select(
            "replica",
            "file_name",
            _range_start(range_bytes).alias("offset"),
            col("range_digest").alias("digest"),
        )
        span = range_bytes * fanout
        levels = {range_bytes: level_df}
        while max(levels) <= max_offset:
            nodes = level_df.groupBy(
                "replica", "file_name", _range_start(span).alias("start")
            )
            nodes = nodes.agg(sha2(to_json(children), 256).alias("digest"))
            level_df = levels[span] = materialize(
                nodes.withColumnRenamed("start", "offset"), "nodes"
            )
            span *= fanout
        return cls(leaves, levels)

    @property
    def roots(self) -> DataFrame:
        """The ``root`` digest of each non-empty copy."""
        top_level = self.levels[max(self.levels)]
        return top_level.select("replica", "file_name", col("digest").alias("root"))

    def disputed_leaves(self, replica_count: int) -> DataFrame:
        """Traverse the trees top-down and return the leaves at offsets where the replicas differ."""

        def find_mismatched_keys(nodes: DataFrame) -> DataFrame:
            all_match = (count("*") == replica_count) & (
                F.min("digest") == F.max("digest")
            )
            return (
                nodes.groupBy(_NODE_KEY)
                .agg(all_match.alias("agree"))
                .where("not agree")
                .select(_NODE_KEY)
            )

        spans = sorted(self.levels, reverse=True)
        candidates = self.levels[spans[0]]
        for span, child_level in zip(
            spans, [*map(self.levels.get, spans[1:]), self.leaves]
        ):
            # Materialize the few mismatched nodes so Spark knows their size and can broadcast them
            # instead of shuffling the child level.
            parents = find_mismatched_keys(candidates).withColumnRenamed(
                "offset", "parent"
            )
            parents = materialize(parents, "differing-nodes")
            children = child_level.withColumn("parent", _range_start(span))
            candidates = children.join(
                parents, ["file_name", "parent"], "left_semi"
            ).drop("parent")
        candidates = materialize(candidates, "suspects")
        return candidates.join(find_mismatched_keys(candidates), _NODE_KEY, "left_semi")


def _is_valid_record() -> Column:
    """Return whether a leaf is a readable record that did not fail digest verification."""
    return col("is_readable") & ~col("is_verified").eqNullSafe(False)


def _resolve_disputed_records(
    disputed: DataFrame, leaves: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Return the expected record at each disputed offset and the replicas that store it there.

    Unresolved conflicts are marked ``undecided`` and have a null ``repair_from``.
    """
    valid_replicas = (
        leaves.groupBy("replica", "file_name")
        .agg(bool_and(_is_valid_record()).alias("is_flawless"))
        .groupBy("file_name")
        .agg(collect_list(when(col("is_flawless"), col("replica"))).alias("flawless"))
    )
    replica_priority = array_position(lit(list(replicas)), col("replica"))
    versions = (
        disputed.where(_is_valid_record())
        .groupBy(
            *_NODE_KEY, "digest", "length", "is_verified", "record_id", "target_uri"
        )
        .agg(
            sort_array(collect_list("replica")).alias("repair_from"),
            F.min(replica_priority).alias("seniority"),
        )
        .join(valid_replicas, "file_name")
    )
    # Select the best offset for each record first, then the best record for each offset.
    votes_for = size("repair_from")
    votes_against = size(array_except("flawless", "repair_from"))
    by_record = Window.partitionBy("file_name", "digest").orderBy(
        -votes_for, votes_against, "seniority"
    )
    by_offset = Window.partitionBy(_NODE_KEY).orderBy(
        -votes_for, desc_nulls_last("is_verified")
    )
    for window in (by_record, by_offset):
        versions = versions.withColumn("rank", rank().over(window)).where("rank = 1")
    record = struct("digest", "length", "record_id", "target_uri", "repair_from")
    return (
        versions.groupBy(_NODE_KEY)
        .agg(
            min_by(record, "seniority").alias("record"),
            ((count("*") > 1) | bool_or(votes_against > votes_for)).alias("undecided"),
        )
        .select(*_NODE_KEY, "record.*", "undecided")
        .withColumn("repair_from", when(~col("undecided"), col("repair_from")))
    )


def _find_discrepancies(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    disputed = materialize(trees.disputed_leaves(len(replicas)), "disputed")
    # Include all invalid leaves: corruption shared by every replica causes no root mismatch.
    actual = disputed.where(_is_valid_record()).unionByName(
        trees.leaves.where(~_is_valid_record())
    )
    expected = _resolve_disputed_records(disputed, trees.leaves, replicas).select(
        *_NODE_KEY,
        struct("*").alias("expected"),
        explode(lit(list(replicas))).alias("replica"),
    )
    joined = expected.join(
        actual.select("replica", *_NODE_KEY, struct("*").alias("found")),
        ["replica", *_NODE_KEY],
        "full",
    )
    actual_offsets = actual.groupBy("replica", "file_name", "digest").agg(
        F.min("offset").alias("now_at")
    )
    problem = (
        when(~col("found.is_readable"), "unreadable")
        .when(~col("found.is_verified"), "altered")
        .when(col("expected.undecided"), "disputed")
        .when(col("now_at").isNotNull(), "moved")
        .when(col("found").isNull(), "missing")
        .when(col("expected").isNotNull(), "altered")
    )
    return (
        joined.withColumn("digest", col("expected.digest"))
        .where(
            col("expected.undecided") | ~col("digest").eqNullSafe(col("found.digest"))
        )
        .join(actual_offsets, ["replica", "file_name", "digest"], "left")
        .where(problem.isNotNull())
        .select(
            "replica",
            *_NODE_KEY,
            coalesce("found.length", "expected.length").alias("length"),
            problem.alias("problem"),
            "expected.record_id",
            "expected.target_uri",
            "expected.repair_from",
        )
    )


@dataclass(frozen=True)
class AuditResult:
    """Result of a fixity audit.

    ``copies`` has one row per file and replica, with its ``root`` and ``status``. The status is
    ``intact``, ``damaged``, ``disputed`` (all of its findings are disputed) or ``missing`` (the
    file is absent or empty).

    ``findings`` has the ``replica``, ``file_name``, ``offset`` and ``length`` of each ``problem``:
    ``unreadable`` bytes, or a record that is ``altered``, ``missing`` or ``moved`` to another
    offset. If any replica has the correct record, ``record_id`` and ``target_uri`` identify it and
    ``repair_from`` lists those replicas. If the correct version cannot be determined, the record is
    ``disputed`` in every replica and ``repair_from`` is null.
    """

    copies: DataFrame
    findings: DataFrame


def audit_replicas(
    copies: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 64 << 10,
    fanout: int = 32,
) -> AuditResult:
    """Compare the copies of each file, given as rows of ``replica``, ``file_name`` and ``path``.

    Records that fail block digest verification are always rejected. Among the remaining versions,
    the one stored by the most replicas wins, and ties prefer a version with a digest. Any remaining
    tie is disputed. One valid copy takes precedence over any number of missing or corrupt ones.
    However, a record is disputed if the fully valid copies that lack it outnumber the copies that
    contain it, because it may have been inserted rather than lost.

    Rows with nulls or a replica outside ``replicas`` are ignored. If a copy has several paths, the
    first in sort order is used.
    """
    manifest = copies.select("replica", "file_name", "path").dropna()
    manifest = manifest.where(col("replica").isin(*replicas))
    manifest = manifest.groupBy("replica", "file_name").agg(F.min("path").alias("path"))
    trees = MerkleTrees.build(manifest, range_bytes, fanout)
    findings = materialize(_find_discrepancies(trees, replicas), "findings")

    problems = findings.groupBy("replica", "file_name").agg(
        bool_and(col("problem") == "disputed").alias("only_disputed")
    )
    status = (
        when(col("root").isNull(), "missing")
        .when(col("only_disputed"), "disputed")
        .when(~col("only_disputed"), "damaged")
        .otherwise("intact")
    )
    copy_statuses = (
        manifest.select("file_name")
        .distinct()
        .withColumn("replica", explode(lit(list(replicas))))
        .join(trees.roots, ["replica", "file_name"], "left")
        .join(problems, ["replica", "file_name"], "left")
        .select("replica", "file_name", "root", status.alias("status"))
    )
    return AuditResult(copy_statuses, findings)
