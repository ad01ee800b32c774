"""Detect and collapse periodic runs (consecutively repeated words or phrases) in text.

A run is a maximal span of words in which words one period apart are identical. Runs are common in
degenerate model output, navigation menus and spam. Each text is processed independently, so no
shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, size, when

from echofall.llm.expressions import bind_once
from echofall.llm.lyndon import find_maximal_runs
from echofall.llm.text_arrays import to_list_array, slices, dictionary_encode_words

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(f"A run has at least 2 periods, not {self.min_repeats}")


def _find_candidate_segments(
    row_ids: np.ndarray, word_ids: np.ndarray, settings: RunSettings
) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of segments that may contain a run, without splitting any.

    Every word of a run occurs in each period, so a run cannot include a word that appears fewer
    than ``min_repeats`` times in its text. Segments too short to contain a run are skipped.
    """
    _, inverse, counts = np.unique(
        row_ids << 32 | word_ids, return_inverse=True, return_counts=True
    )
    candidate_rows = np.where(counts[inverse] >= settings.min_repeats, row_ids, -1)
    boundaries = np.flatnonzero(np.diff(candidate_rows, prepend=-1, append=-1))
    starts, ends = boundaries[:-1], boundaries[1:]
    is_candidate = (candidate_rows[starts] >= 0) & (
        ends - starts >= settings.min_length
    )
    return zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())


def _detect_and_collapse_runs(texts: pa.Array, settings: RunSettings) -> pa.Array:
    row_ids, word_ids, vocabulary = dictionary_encode_words(texts)
    row_offsets = np.searchsorted(row_ids, np.arange(len(texts)))
    runs, keep_mask = [], np.ones(len(word_ids), bool)
    for seg_start, seg_end in _find_candidate_segments(row_ids, word_ids, settings):
        row_id = row_ids[seg_start]
        segment = word_ids[seg_start:seg_end]
        for start, length, period in find_maximal_runs(
            segment, settings.min_length, settings.min_repeats
        ):
            runs.append(
                (row_id, seg_start + start - row_offsets[row_id], length, period)
            )
            keep_mask[seg_start + start + period : seg_start + start + length] = False

    run_row_ids, *fields = np.array(runs, np.int64).reshape(-1, 1 + len(_RUN_FIELDS)).T
    run_structs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    kept_words = to_list_array(
        vocabulary.take(word_ids[keep_mask]),
        np.bincount(row_ids[keep_mask], None, len(texts)),
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array(run_structs, np.bincount(run_row_ids, None, len(texts))),
            pc.binary_join(kept_words, pa.scalar(" ", vocabulary.type)),
        ],
        ["runs", "collapsed"],
    )


def find_runs(text: Column | str, settings: RunSettings = RunSettings()) -> Column:
    """Return a struct of ``runs`` and the ``collapsed`` text, with each run cut to its first period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a
    ``start``, ``length`` and smallest ``period``, measured in words. Runs may overlap or nest, and
    are sorted by start, then period. Words in the collapsed text are joined by a single space.

    Null or empty text has no runs and collapses to an empty string. Text is never truncated, so
    memory usage grows with the length of the individual text.
    """

    def find_periodic_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_and_collapse_runs(texts[chunk], settings)
                for chunk in slices(texts)
            ]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each reference.
    return arrow_udf(find_periodic_runs, _RESULT_SCHEMA).asNondeterministic()(text)


def get_most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties, null if none)."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def periodic_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``runs`` and ``collapsed`` form of its ``text``.

    There is one output row per input row, including duplicates and rows with a null ID. Empty
    input produces empty output.
    """
    runs_df = documents.select("doc_id", find_runs("text", settings).alias("found"))
    return runs_df.select("doc_id", "found.*")


def collapse_periodic_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Replace each ``text`` that has runs with its collapsed form, keeping all rows and columns.

    Nulls and texts without runs are left unchanged, including their whitespace.
    """
    text = documents["text"]

    def collapse_if_periodic(result: Column) -> Column:
        return when(size(result["runs"]) > 0, result["collapsed"]).otherwise(text)

    return documents.withColumn(
        "text", bind_once(find_runs(text, settings), collapse_if_periodic)
    )
