"""Pack rows that share a key into a bundle: a single row with one array per value column.

Bundled gates are much cheaper to join, shuffle and sort than individual gate rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.types import ArrayType, StructField, StructType

from echofall.functions.arrow import get_list_offsets
from echofall.session import clone_session

# Approximate number of rows a task bundles at once. Bounds task memory and bundle size.
_ROWS_AT_A_TIME = 100_000

_NARROW_ROW_ARROW_CONF = {
    # Limit batches by row count. With any lower byte limit, Spark checks batch size on every row.
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
    # Shuffled bundles are half the size of their rows, but a task must still hold the full rows.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}


def create_bundling_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for bundling narrow rows, such as gates."""
    return clone_session(spark, _NARROW_ROW_ARROW_CONF)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_AT_A_TIME:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _bundle_batches(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        indexed_keys = pa.table(batch.select(key)).append_column(
            "_row", [np.arange(len(batch))]
        )
        groups = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("_row", "list")]
        )
        row_indices = groups["_row_list"].combine_chunks()
        bundles = groups.select(key)
        offsets = get_list_offsets(row_indices)
        grouped_values = batch.drop_columns(key).take(row_indices.flatten())
        for name, values in zip(grouped_values.column_names, grouped_values.columns):
            bundles = bundles.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        yield from bundles.to_batches()


def bundle_rows(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collect ``value_cols`` into arrays by ``key``. There is no shuffle, so keys may repeat.

    The input need not be sorted, but better clustering by key produces fewer bundles.
    """
    data_types = {name: df.schema[name].dataType for name in key}
    data_types |= {name: ArrayType(df.schema[name].dataType) for name in value_cols}
    schema = StructType(
        [StructField(name, data_type) for name, data_type in data_types.items()]
    )
    return df.select(*key, *value_cols).mapInArrow(
        partial(_bundle_batches, key=list(key)), schema
    )


def explode_bundles(bundles: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode bundles back into individual rows, preserving all other bundle columns."""
    exploded_values = inline(arrays_zip(*value_cols)).alias(*value_cols)
    return bundles.select(*bundles.drop(*value_cols).columns, exploded_values)
