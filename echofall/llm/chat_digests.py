"""Compute digests of conversations decoded from their tokens, for validation against the source."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from echofall.llm.chat import ChatFormat

_ROWS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = Counter()
    for part in parts:
        if part["is_whole"]:
            return part
        turns_hasher.update(part["transcript"])
        loss_hasher.update(part["loss_text"])
        counts.update({name: part[name] for name in _COUNT_COLUMNS})
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **counts}


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def compute_conversation_digests(
    formatted_df: DataFrame, chat_format: ChatFormat
) -> DataFrame:
    """Return one digest row per conversation in the output of ``ChatFormat.assemble``.

    Digests are computed from the token ids and loss mask only. ``turns_sha256`` covers each turn's
    role and text, each followed by a newline; ``loss_sha256`` covers the unescaped text selected by
    the loss mask. Parts are decoded, and single-part conversations hashed, before the shuffle.
    SHA-256 must be computed sequentially, so the texts of a multi-part conversation are then
    streamed through a single task.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    decoded_df = formatted_df.select(
        col("conv_id").cast("bigint"),
        "part",
        "is_whole",
        size("ids").alias("n_tokens"),
        chat_format.text("ids").alias("text"),
        chat_format.loss_text(col("ids"), col("loss_mask")).alias("loss_text"),
    )
    parts_df = decoded_df.withColumn("turns", chat_format.turns("text")).select(
        "conv_id",
        "part",
        "is_whole",
        "n_tokens",
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        array_join(transform("turns", serialize_turn), "")
        .cast("binary")
        .alias("transcript"),
        col("loss_text").cast("binary"),
    )
    is_whole = col("is_whole")
    parts_df = parts_df.withColumns(
        {
            "turns_sha256": when(is_whole, sha2("transcript", 256)),
            "loss_sha256": when(is_whole, sha2("loss_text", 256)),
            "transcript": when(~is_whole, col("transcript")),
            "loss_text": when(~is_whole, col("loss_text")),
        }
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.drop("part").mapInArrow(
        _digest_sorted_parts, from_arrow_schema(_DIGEST_SCHEMA)
    )
