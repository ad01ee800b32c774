"""Arrow helpers for steps that need Python: binary data, recurrences and small graphs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(
    func: Callable[[Any], Any], column: Column | str, result_type: str
) -> Column:
    """Apply ``func`` element-wise in an Arrow UDF, for large values such as files or map tiles."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    convert_batch.__name__ = func.__name__
    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and evaluates it twice.
    return arrow_udf(convert_batch, result_type).asNondeterministic()(column)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths())]).astype(np.int32)


def split_batches_by_marker(
    batches: Iterable[pa.RecordBatch], marker_col: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Split a partition into consecutive groups, starting a new one at each non-null ``marker_col``.

    Yields each group's marker value and batches. The batches are streamed and must be consumed
    before advancing to the next group.
    """

    def iter_group_slices() -> Iterator[tuple[int, Any, pa.RecordBatch]]:
        group_id, marker_value = 0, None
        for batch in batches:
            bounds = np.union1d(
                [0, batch.num_rows], np.flatnonzero(batch[marker_col].is_valid())
            )
            for start, end in zip(bounds, bounds[1:]):
                if (marker := batch[marker_col][start]).is_valid:
                    group_id = group_id + 1
                    marker_value = marker.as_py()
                yield group_id, marker_value, batch.slice(start, end - start)

    for (_, marker_value), slices in groupby(iter_group_slices(), key=itemgetter(0, 1)):
        yield marker_value, map(itemgetter(2), slices)
