"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to the epoch limit. A
document's virtual finish time is the cumulative word count of its source, including the document,
divided by the source's target. Sorting all queues by finish time interleaves the sources in their
target proportions throughout the mix, which is cut off at the total budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from echofall.llm.expressions import word_count
from echofall.llm.ranges import add_running_total
from echofall.operators.ordering import assign_global_row_numbers
from echofall.storage.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """The word budget as a multiple of corpus size, the epoch limit per source, and the seed."""

    budget_factor: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per ``source``, using null-safe equality."""
    lookup_df = lookup_df.withColumnRenamed("source", "same_source")
    join_condition = col("source").eqNullSafe(col("same_source"))
    return df.join(lookup_df, join_condition, "left").drop("same_source")


def _shuffle_key(seed: int) -> Column:
    """Return the sort key that deterministically shuffles documents within a source."""
    return struct(xxhash64("doc_id", lit(seed)).alias("draw"), "doc_id").alias("ticket")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern``.

    Sources are sorted by code point, nulls last.
    """
    sources = documents.select("source").distinct()
    numbered, _ = assign_global_row_numbers(
        sources, [asc_nulls_last("source")], "number"
    )
    index = ((col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, pattern)))[index].alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size`` and ``target``, and the total word budget."""
    sources = _join_on_source(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
    )
    sources = materialize(sources, "sources")
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(settings.max_epochs)

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum("source_size")),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        budget = total_words * settings.budget_factor
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(cap, words_per_weight * weight).alias("target")
    return sources.select("source", "source_size", target), budget


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, settings: MixSettings
) -> DataFrame:
    documents = sizes.groupBy("source", _shuffle_key(settings.seed)).agg(
        F.sum("size").alias("size")
    )
    queues = add_running_total(documents, "size", ["ticket"], "queued", per=["source"])
    cumulative_words = col("epoch") * col("source_size") + col("queued")
    epochs = sequence(lit(0), lit(max(math.ceil(settings.max_epochs) - 1, 0)))
    # Stop each source once it reaches its target, even if other sources leave budget unused.
    candidates = (
        _join_on_source(queues, targets)
        .withColumn("epoch", explode(epochs))
        .filter(cumulative_words - col("size") < col("target"))
        .withColumn("finish_time", cumulative_words / col("target"))
        .select("source", "ticket", "epoch", "size", "finish_time")
    )
    mixed = add_running_total(
        candidates, "size", ["finish_time", "source", "epoch", "ticket"], "mix_size"
    )
    return mixed.filter(col("mix_size") <= budget).select(
        "ticket.doc_id", "source", "epoch", "size", "finish_time", "mix_size"
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``sizes`` has each row's ``doc_id``, ``source`` and ``size`` in words. ``targets`` has each
    source's ``source_size`` and ``target``. ``schedule`` has one row per occurrence of a document
    in the mix; its ``mix_size`` is the inclusive running word count and defines the training order.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    settings: MixSettings

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Add a ``copies`` column with the number of times each row is sampled.

        The mix is a prefix of each source's queue, so the last scheduled entry determines the
        counts for the whole source.
        """
        shuffle_key = _shuffle_key(self.settings.seed)
        cutoffs = self.schedule.groupBy("source").agg(
            F.max(struct("epoch", shuffle_key)).alias("end")
        )
        copies = col("end.epoch") + (shuffle_key <= col("end.ticket")).cast("int")
        df = _join_on_source(df, materialize(cutoffs, "queue-ends"))
        return df.withColumn("copies", zeroifnull(copies))

    def report(self) -> DataFrame:
        """Return each row's size, its source's size and target, and the words and copies sampled."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(_join_on_source(self.sizes, self.targets)).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def take(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built from, emitting a row per sampled copy."""
        df = self._with_copies(
            documents.select("doc_id", "source", struct("*").alias("row"))
        )
        return df.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of (``doc_id``, ``source``, ``text``) rows from a ``weight`` per ``source``.

    The budget is allocated in proportion to weight. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed. Documents are never split, so each source
    ends within one document of its target, and the total never exceeds the budget. The plan is
    deterministic for a given seed, regardless of input partitioning.

    A null text has size 0, and a null source is treated as a regular source. Sources with no words
    or no positive weight are excluded. Rows with the same source and id (including null) are
    sampled together. Ties in finish time are broken by source name. Texts are never truncated, and
    empty input produces an empty mix.
    """
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    sizes = materialize(sizes, "sizes")
    targets, budget = _compute_source_targets(sizes, weights, settings)
    schedule = materialize(
        _build_schedule(sizes, targets, budget, settings), "schedule"
    )
    return MixPlan(sizes, targets, schedule, settings)
