"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated before the search. Two fingerprints within the maximum Hamming
distance match on at least one LSH band, so the fingerprints are sorted by Gray rank once per band,
with that band moved to the leading bits. The sorted order is split into pages of bounded size, and
each page is searched with its own index.

Band width grows with the corpus, so the fingerprints sharing a band value usually fit in one page.
When they span several, each page's common bits determine which page pairs must be compared, so a
skewed band value is searched exhaustively across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from echofall.llm.bands import BITS, LshBands
from echofall.llm.expressions import or_empty
from echofall.llm.gray_index import find_component_roots
from echofall.llm.span_hashes import hash_spans
from echofall.llm.text_arrays import (
    to_list_array,
    byte_lengths,
    get_concatenated_bytes,
    slices,
    explode_words,
)
from echofall.operators.components import connected_components
from echofall.storage.scratch import materialize

FINGERPRINTS_PER_PAGE = 10_000

_BYTES_PER_SLICE = 1 << 18
_SHINGLES_PER_BATCH = 15_000
# Lookup table from byte value to per-bit votes: +1 for a set bit, -1 for an unset bit.
_BIT_VOTES_BY_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8) * 2.0 - 1
)
_NULL_ID_SENTINEL = 2**63 - 1

_NODE_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_PAGE_SCHEMA = f"""
    band int, band_value bigint, ones bigint, zeros bigint, codes array<bigint>,
    nodes array<{_NODE_TYPE}>"""


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance between near duplicates, and hash seed.

    ``blocks`` is the number of blocks ``LshBands`` splits a fingerprint into. By default it is
    derived from the number of distinct fingerprints. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    blocks: int | None = None


def _hash_shingles(
    texts: pa.Array, settings: SimHashSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every shingle, in batches of bounded size.

    Words are concatenated with one space after each, so every shingle is a contiguous byte span.
    """
    row_ids, words = explode_words(pc.ascii_lower(texts))
    empty, space = pa.array(["", " "], words.type)
    buffer = get_concatenated_bytes(pc.binary_join_element_wise(words, empty, space))
    word_offsets = np.append(0, np.cumsum(byte_lengths(words) + 1))
    word_counts = np.bincount(row_ids, minlength=len(texts))
    shingle_sizes = np.minimum(word_counts, settings.shingle_words)
    shingle_starts = np.flatnonzero(
        np.arange(len(row_ids)) <= (np.cumsum(word_counts) - shingle_sizes)[row_ids]
    )
    for batch_start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        batch = shingle_starts[batch_start : batch_start + _SHINGLES_PER_BATCH]
        batch_rows = row_ids[batch]
        base = word_offsets[batch[0]]
        starts = word_offsets[batch] - base
        ends = word_offsets[batch + shingle_sizes[batch_rows]] - 1 - base
        yield batch_rows, hash_spans(
            buffer[base : base + ends[-1]], starts, ends, settings.seed
        )


def _compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> np.ndarray:
    """Compute fingerprints, tallying bit votes one byte at a time from per-text byte histograms."""
    votes = np.zeros((len(texts), BITS // 8, 8))
    for row_ids, hashes in _hash_shingles(texts, settings):
        bin_offsets = (row_ids - row_ids[0]) * 256
        batch_votes = votes[row_ids[0] : row_ids[-1] + 1]
        for byte_index, byte_values in enumerate(
            hashes.astype(">u8").view(np.uint8).reshape(len(row_ids), -1).T
        ):
            counts = np.bincount(
                bin_offsets + byte_values, minlength=len(batch_votes) * 256
            )
            batch_votes[:, byte_index] += counts.reshape(-1, 256) @ _BIT_VOTES_BY_BYTE
    return np.packbits(votes > 0).view(">i8").astype(np.int64)


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the SimHash as a bigint: the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, including duplicates. A text shorter
    than the shingle size forms a single shingle. A text that is null or has no words hashes to 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk_slice] for chunk_slice in slices(texts, _BYTES_PER_SLICE))
        return pa.array(
            np.concatenate([_compute_fingerprints(chunk, settings) for chunk in chunks])
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each reference.
    return arrow_udf(simhash, "bigint").asNondeterministic()(or_empty(text))


def _gray_rank(code: Column) -> Column:
    """Return the code's index in the reflected Gray sequence, computed as a prefix XOR of its bits."""
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], leading_band: int, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield single-band pages. A band value that may continue in another page gets its own page."""
    for batch in batches:
        for start in range(0, batch.num_rows, page_size):
            entries = batch[start : start + page_size]
            bands = entries["band"].to_numpy()
            codes = entries["code"].to_numpy()
            band_values = (codes.view(np.uint64) & leading_band).view(np.int64)
            band_starts = np.flatnonzero(np.diff(bands)) + 1
            value_starts = np.union1d(
                band_starts, np.flatnonzero(np.diff(band_values)) + 1
            )
            bounds = np.unique(
                [0, *band_starts, *value_starts[:1], *value_starts[-1:], len(codes)]
            )
            starts, sizes = bounds[:-1], np.diff(bounds)
            has_multiple_values = [
                band_values[first] != band_values[end - 1]
                for first, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    "band": bands[starts],
                    "band_value": pa.array(
                        band_values[starts], mask=np.array(has_multiple_values)
                    ),
                    "ones": np.bitwise_and.reduceat(codes, starts),
                    "zeros": np.bitwise_and.reduceat(~codes, starts),
                    "codes": to_list_array(codes, sizes),
                    "nodes": to_list_array(entries["node"], sizes),
                }
            )


def _choose_bands(
    distinct_fingerprints: DataFrame, settings: SimHashSettings, page_size: int
) -> LshBands:
    if settings.blocks is None:
        return LshBands.fitting(
            distinct_fingerprints.count(), settings.max_distance, page_size
        )
    return LshBands(settings.blocks, settings.max_distance)


def _build_pages(
    distinct_fingerprints: DataFrame, bands: LshBands, page_size: int
) -> DataFrame:
    codes = bands.codes(col("fingerprint"))
    entries = distinct_fingerprints.select(
        "node", posexplode(codes).alias("band", "code")
    )
    paginate = partial(_split_into_pages, leading_band=bands.mask, page_size=page_size)
    sorted_entries = entries.withColumn("rank", _gray_rank(col("code"))).orderBy(
        "band", "rank"
    )
    pages = sorted_entries.mapInArrow(paginate, _PAGE_SCHEMA).withColumn(
        "page", monotonically_increasing_id()
    )
    return materialize(pages, "pages")


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return each page on its own, plus page pairs whose band value and common bits allow a match."""
    a, b = (
        pages.select("band", "band_value", "page", "ones", "zeros").alias(name)
        for name in "ab"
    )
    distance_lower_bound = expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
    pairs = (
        a.join(b, ["band", "band_value"])
        .filter(
            (col("a.page") < col("b.page")) & (distance_lower_bound <= max_distance)
        )
        .select("a.page", col("b.page").alias("other_page"))
    )
    contents = pages.select("page", "codes", "nodes")
    other_contents = contents.toDF("other_page", "other_codes", "other_nodes")
    paired_contents = pairs.join(contents, "page").join(other_contents, "other_page")
    return paired_contents.unionByName(contents, allowMissingColumns=True)


def _find_edges(
    batches: Iterator[pa.RecordBatch], bands: LshBands
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the near duplicates in each page or pair, at most one per fingerprint."""
    for batch in batches:
        for page_pair in batch.to_struct_array():
            codes = page_pair["codes"].values.to_numpy().view(np.uint64)
            nodes = page_pair["nodes"].values
            other_codes = None
            if page_pair["other_codes"].is_valid:
                other_codes = page_pair["other_codes"].values.to_numpy().view(np.uint64)
                nodes = pa.concat_arrays([nodes, page_pair["other_nodes"].values])
            roots = find_component_roots(
                codes, other_codes, bands.max_distance, bands.mask
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": nodes.take(roots[non_roots]), "b": nodes.take(non_roots)}
            )


def _document_key() -> Column:
    """Return a composite key that distinguishes documents even when IDs are duplicated or null."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def _compute_components(
    documents: DataFrame, settings: SimHashSettings, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint`` and input ``split``, and each fingerprint's ``component``."""
    fingerprints = documents.select(
        "doc_id",
        _document_key().alias("node"),
        fingerprint("text", settings).alias("fingerprint"),
        spark_partition_id().alias("split"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("node")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    bands = _choose_bands(distinct_fingerprints, settings, page_size)
    page_pairs = _find_candidate_page_pairs(
        _build_pages(distinct_fingerprints, bands, page_size), bands.max_distance
    )
    edges = page_pairs.mapInArrow(
        partial(_find_edges, bands=bands), f"a {_NODE_TYPE}, b {_NODE_TYPE}"
    )
    components = distinct_fingerprints.join(
        connected_components(edges), "node", "left"
    ).select("fingerprint", coalesce("component", "node").alias("component"))
    return fingerprints, materialize(components, "fingerprint-components")


def group_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    page_size: int = FINGERPRINTS_PER_PAGE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``doc_id`` and ``text`` row.

    ``component_id`` is the smallest ID in the connected component, and is null only if all of its
    IDs are null. Texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. ``page_size`` bounds the work per task and does not affect the result. Texts
    are never truncated, and empty input produces empty output.
    """
    fingerprints, components = _compute_components(documents, settings, page_size)
    # Salt the join key with the input split to avoid skew: each split looks up a fingerprint once,
    # so a large duplicate group is never shuffled to a single task.
    salted_key = ["fingerprint", "split"]
    components = (
        fingerprints.select(salted_key).distinct().join(components, "fingerprint")
    )
    min_doc_id = nullif("component.doc_id", lit(_NULL_ID_SENTINEL))
    return fingerprints.join(components, salted_key).select(
        "doc_id", "fingerprint", coalesce(min_doc_id, "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    page_size: int = FINGERPRINTS_PER_PAGE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest ID, per ``group_near_duplicates`` group."""
    _, components = _compute_components(documents, settings, page_size)
    # Join on flat columns: joining on the struct would add a cast and shuffle the texts again.
    key_cols = ["doc_id", "text_hash"]
    is_first_per_key = (
        row_number().over(Window.partitionBy(key_cols).orderBy(key_cols)) == 1
    )
    return (
        documents.select(struct("*").alias("row"), _document_key().alias("node"))
        .select("row", "node.*")
        .withColumn("is_first", is_first_per_key)
        .filter("is_first")
        .join(components.select("component.*").distinct(), key_cols, "left_semi")
        .select("row.*")
    )
