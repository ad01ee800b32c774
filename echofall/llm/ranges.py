"""Range partitioning with explicit boundaries, for computations that span partitions.

Spark's built-in range partitioning does not expose its boundaries and resamples them on every
execution. Here they are sampled once and embedded as a literal, so a row's range is an ordinary
column: window functions can use it without a second shuffle, and a retried task assigns its rows to
the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from echofall.llm.expressions import bind_once
from echofall.storage.scratch import materialize

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns keys from splitter ``r - 1`` (inclusive) to splitter ``r`` (exclusive) to range ``r``."""

    key: Column
    splitters: Column
    count: int

    @classmethod
    def sampled(cls, df: DataFrame, key: Column) -> RangePartitioner:
        """Build about one range per shuffle partition from a bounded sample of bounded-size keys."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES) / max(
            df.count(), 1
        )
        sampled_keys = df.sample(min(fraction, 1.0), seed=0).select(key.alias("key"))
        step = ceil(size("keys") / num_partitions)
        splitters = F.filter("keys", lambda _, index: (index > 0) & (index % step == 0))
        splitters_json, num_ranges = (
            sampled_keys.agg(sort_array(collect_list("key")).alias("keys"))
            .select(to_json(splitters), size(splitters) + 1)
            .first()
        )
        key_type = sampled_keys.schema["key"].dataType
        return cls(key, from_json(lit(splitters_json), ArrayType(key_type)), num_ranges)

    def number(self) -> Column:
        """Return each row's ``range`` index, found by binary search over the splitters."""
        strides = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def binary_search(key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                should_advance = get(self.splitters, index + stride - 1) <= key
                return when(should_advance, index + stride).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return bind_once(self.key, binary_search).alias("range")

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the ``range`` column and repartition so that each range has its own partition."""
        return df.select("*", self.number()).repartitionById(self.count, "range")


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of ``value_col`` within each ``per`` group. ``order_by`` must have no ties.

    A large group spans many ranges. Each range computes a local running total and adds the group's
    subtotal from the preceding ranges as an offset. Only the first group in a range can start in an
    earlier one, so at most one offset per range is broadcast.
    """
    df = materialize(df, "unsorted")
    partitioner = RangePartitioner.sampled(df, struct(*per, *order_by))
    join_key = struct("range", *per).alias("piece")
    preceding_ranges = (
        Window.partitionBy(*per)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(partitioner.number(), *per)
        .agg(F.sum(value_col).alias("subtotal"))
        .select(join_key, F.sum("subtotal").over(preceding_ranges).alias("carried"))
        .filter(col("carried").isNotNull())
    )
    local_window = Window.partitionBy("range", *per).orderBy(*order_by)
    return (
        partitioner.deal(df)
        .select("*", join_key, F.sum(value_col).over(local_window).alias(output_col))
        .join(broadcast(offsets_df), "piece", "left")
        .select(
            *df.columns, (col(output_col) + zeroifnull("carried")).alias(output_col)
        )
    )
