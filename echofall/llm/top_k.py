"""Exact top-k inner product search, using histogram-based selection instead of sorting scores.

Queries and candidates are materialized once as tiles of bounded size, and each task reads some
tiles of both. Each pass scores all pairs and builds a per-query histogram over the interval known
to contain the k-th highest score. The merged histogram narrows that interval until it is a single
value. A final pass keeps the scores at or above that threshold.

All queries share each pass, so the number of passes depends only on the bit width of the scores.
No vectors, intervals or histograms are collected to the driver, and candidates are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
)

from echofall.llm.text_arrays import to_list_array
from echofall.storage.scratch import materialize

VECTORS_PER_TILE = 4096

_COMPONENTS_PER_TILE = 1 << 20
_BIN_BITS = 9
_SCORE_BITS = 64
_EXACT_DOUBLE_BITS = 53
_SCORES_PER_STEP = 400_000

_TILE_SCHEMA = "ids array<bigint>, components binary, item_type string, longest double"
_INTERVALS_TYPE = "array<struct<number: bigint, floor: bigint, wanted: bigint>>"
_HISTOGRAM_SCHEMA = (
    "tile bigint, number bigint, floor bigint, wanted bigint, count bigint"
)
_SHORTLIST_SCHEMA = (
    "tile bigint, number bigint, vec_id bigint, score bigint, query_id bigint"
)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _build_tile(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack the vectors into one matrix, using the narrowest integer type that fits."""
    dims = batch["vector"].value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()), np.int64)
    matrix[np.arange(dims.max()) < dims[:, None]] = batch["vector"].flatten()
    dtype = np.min_scalar_type(int(min(matrix.min(initial=0), ~matrix.max(initial=0))))
    return pa.record_batch(
        {
            "ids": to_list_array(batch["vec_id"], [len(dims)]),
            "components": [matrix.astype(dtype).tobytes()],
            "item_type": [dtype.str],
            "longest": [np.linalg.norm(matrix, axis=1).max()],
        }
    )


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_dim = batch["vector"].value_lengths().to_numpy().max(initial=1)
        rows_per_tile = min(max(_COMPONENTS_PER_TILE // max_dim, 1), tile_size)
        for start in range(0, batch.num_rows, rows_per_tile):
            yield _build_tile(batch[start : start + rows_per_tile])


def _materialize_tiles(
    vectors: DataFrame, name: str, tile_size: int
) -> tuple[DataFrame, float]:
    """Materialize the vectors as tiles. Return them in column ``name``, with the maximum L2 norm."""
    tiles = materialize(
        vectors.mapInArrow(
            partial(_split_into_tiles, tile_size=tile_size), _TILE_SCHEMA
        ),
        name,
    )
    max_norm = tiles.agg(F.max("longest")).first()[0]
    return (
        tiles.select(struct("ids", "components", "item_type").alias(name)),
        max_norm or 0.0,
    )


@dataclass(frozen=True)
class _SearchPass:
    """State of one pass. Each query's k-th score lies in ``[floor, floor + 2 ** bits)``."""

    skip_own_id: bool
    score_bits: int
    bits: int

    @property
    def bin_bits(self) -> int:
        return max(self.bits - _BIN_BITS, 0)

    def open(self, tile: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        """Decode a tile into its ids and matrix, using float64 when the scores stay exact."""
        ids = tile["ids"].values.to_numpy()
        components = np.frombuffer(
            tile["components"].as_py(), tile["item_type"].as_py()
        )
        dtype = np.float64 if self.score_bits <= _EXACT_DOUBLE_BITS else np.int64
        return ids, components.astype(dtype).reshape(len(ids), -1)


class _QueryTile:
    """A tile's queries that have candidates. Each needs ``wanted`` scores from its interval."""

    def __init__(self, pair: pa.StructScalar, search: _SearchPass) -> None:
        self.tile, self._search = pair["tile"], search
        intervals = pair["intervals"].values.flatten()
        self.numbers, self.floors, self.wanted = (
            field.to_numpy() for field in intervals
        )
        self.ids, self._matrix = (
            array[self.numbers] for array in search.open(pair["queries"])
        )

    def scores(self, candidates: pa.StructScalar) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, candidate ids and scores for pairs at or above the query's floor."""
        candidate_ids, matrix = self._search.open(candidates)
        dim = min(self._matrix.shape[1], matrix.shape[1])
        queries = self._matrix[:, :dim]
        step = max(_SCORES_PER_STEP // len(self.ids), 1)
        for start in range(0, len(candidate_ids), step):
            chunk_ids = candidate_ids[start : start + step]
            chunk = matrix[start : start + step, :dim].T
            scores = (queries @ chunk).astype(np.int64)
            is_eligible = not self._search.skip_own_id or self.ids[:, None] != chunk_ids
            if self._search.score_bits > _SCORE_BITS:
                # An int64 sum that has overflowed is far from its float64 estimate.
                has_overflowed = (
                    np.abs(queries.astype(float) @ chunk - scores) > 2.0**62
                )
                if (has_overflowed & is_eligible).any():
                    raise OverflowError(
                        "A score exceeds 64 bits; quantize with a smaller scale"
                    )
            is_hit = (scores >= self.floors[:, None]) & is_eligible
            query_indices, candidate_indices = np.nonzero(is_hit)
            yield query_indices, chunk_ids[candidate_indices], scores[is_hit]


def _score_tiles(
    batches: Iterator[pa.RecordBatch], search: _SearchPass
) -> Iterator[tuple[_QueryTile, Iterator[tuple[np.ndarray, ...]]]]:
    """Group consecutive tile pairs by query tile, and yield each query tile with its scores."""
    pairs = (pair for batch in batches for pair in batch.to_struct_array())
    for _, group in groupby(pairs, lambda pair: pair["tile"].as_py()):
        first = next(group)
        queries = _QueryTile(first, search)
        scores = (queries.scores(pair["candidates"]) for pair in chain([first], group))
        yield queries, chain.from_iterable(scores)


def _compute_histograms(
    batches: Iterator[pa.RecordBatch], search: _SearchPass
) -> Iterator[pa.RecordBatch]:
    for queries, hit_chunks in _score_tiles(batches, search):
        counts = np.zeros((len(queries.ids), 2**_BIN_BITS), np.int64)
        for query_indices, _, scores in hit_chunks:
            bins = (scores - queries.floors[query_indices]).view(
                np.uint64
            ) >> search.bin_bits
            flat_indices = (query_indices << _BIN_BITS) + bins.view(np.int64)
            np.add.at(
                counts.reshape(-1),
                flat_indices[bins < 2 ** (search.bits - search.bin_bits)],
                1,
            )
        # Prune bins with enough higher scores in this task alone: they cannot hold the k-th score.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_indices, bins = np.nonzero(
            (counts > 0) & (count_above < queries.wanted[:, None])
        )
        yield pa.record_batch(
            {
                "tile": pa.repeat(queries.tile, len(query_indices)),
                "number": queries.numbers[query_indices],
                "floor": queries.floors[query_indices] + (bins << search.bin_bits),
                "wanted": queries.wanted[query_indices],
                "count": counts[query_indices, bins],
            }
        )


def _narrow_intervals(tile_pairs: DataFrame, search: _SearchPass) -> DataFrame:
    """Narrow each query's interval to the bin of its k-th score, or its lowest if it has fewer."""
    bin_window = Window.partitionBy("tile", "number").orderBy(desc("floor"))
    count_above = F.sum("count").over(bin_window) - col("count")
    return (
        tile_pairs.mapInArrow(
            partial(_compute_histograms, search=search), _HISTOGRAM_SCHEMA
        )
        .groupBy("tile", "number", "floor", "wanted")
        .agg(F.sum("count").alias("count"))
        .withColumn("wanted", col("wanted") - count_above)
        .filter("wanted > 0")
        .groupBy("tile", "number")
        .agg(F.min("floor").alias("floor"), F.min("wanted").alias("wanted"))
        .groupBy("tile")
        .agg(collect_list(struct("number", "floor", "wanted")).alias("intervals"))
    )


def _shortlist_candidates(
    batches: Iterator[pa.RecordBatch], search: _SearchPass
) -> Iterator[pa.RecordBatch]:
    """Yield all candidates above the k-th score, plus the task's ``wanted`` lowest-id ties."""
    for queries, hit_chunks in _score_tiles(batches, search):
        above_threshold = ties = np.zeros((3, 0), np.int64)
        for hits in map(np.stack, hit_chunks):
            is_tie = hits[2] == queries.floors[hits[0]]
            above_threshold = np.hstack([above_threshold, hits[:, ~is_tie]])
            if is_tie.any():
                ties = np.hstack([ties, hits[:, is_tie]])
                ties = ties[:, np.lexsort((ties[1], ties[0]))]
                tie_rank = np.arange(ties.shape[1]) - np.searchsorted(ties[0], ties[0])
                ties = ties[:, tie_rank < queries.wanted[ties[0]]]
        query_indices, candidate_ids, scores = np.hstack([above_threshold, ties])
        yield pa.record_batch(
            {
                "tile": pa.repeat(queries.tile, len(query_indices)),
                "number": queries.numbers[query_indices],
                "vec_id": candidate_ids,
                "score": scores,
                "query_id": queries.ids[query_indices],
            }
        )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id. Rows
    with a null id, vector or component are ignored, and shorter vectors are zero-padded. Duplicate
    rows are treated as separate queries or candidates. Overflow is an error only when the score of
    a query and one of its candidates does not fit in a ``bigint``. ``block_size`` is the maximum
    number of vectors per tile and does not affect the result.
    """
    # Queries are often a sparse subset of a table, so rebalance to avoid many nearly empty tiles.
    rebalanced_queries = _filter_valid_vectors(queries).hint("rebalance")
    query_tiles, max_query_norm = _materialize_tiles(
        rebalanced_queries, "queries", block_size
    )
    candidate_tiles, max_candidate_norm = _materialize_tiles(
        _filter_valid_vectors(candidates), "candidates", block_size
    )
    # This hint makes each task read both sides' tiles from storage instead of broadcasting one.
    candidate_tiles = candidate_tiles.hint("shuffle_replicate_nl")
    # The product of the norms bounds every inner product; the factor allows for rounding error.
    score_bits = (
        math.ceil(max_query_norm * max_candidate_norm * 1.000001).bit_length() + 1
    )
    search = _SearchPass(skip_own_id, score_bits, min(score_bits, _SCORE_BITS))

    min_score = lit(-(2 ** (search.bits - 1)))
    initial_intervals = transform(
        "queries.ids", lambda _, index: struct(index, min_score, lit(k))
    )
    initial_columns = {
        "tile": monotonically_increasing_id(),
        "intervals": initial_intervals.cast(_INTERVALS_TYPE),
    }
    active_tiles = materialize(query_tiles.withColumns(initial_columns), "intervals")
    while search.bits:
        intervals = _narrow_intervals(active_tiles.crossJoin(candidate_tiles), search)
        active_tiles = materialize(
            active_tiles.drop("intervals").join(intervals, "tile"), "intervals"
        )
        search = replace(search, bits=search.bin_bits)

    tile_pairs = active_tiles.crossJoin(candidate_tiles)
    shortlist = tile_pairs.mapInArrow(
        partial(_shortlist_candidates, search=search), _SHORTLIST_SCHEMA
    )
    rank_window = Window.partitionBy("tile", "number").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return shortlist.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
