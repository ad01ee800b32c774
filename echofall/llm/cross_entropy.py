"""Cross-entropy difference: how much better a target corpus predicts a text than the full corpus.

Implements the data selection method of Moore and Lewis (2010). Two n-gram models with the same
order, smoothing and vocabulary are trained: a target model on the target documents and a background
model on all documents.

The counts are exact, grow with the corpus and are never collected on one node. Documents are packed
into blocks, and n-grams are hash-partitioned into shards. Each block sends its distinct n-grams and
their counts through a ``ShardRouter`` to their shards, which aggregate them and return the totals.
However frequent an n-gram is, a task receives it only once per sender. The vocabulary is sharded the
same way: each block sends its distinct words to their shards, which return a token id for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from echofall.llm.blobs import pack_integers, pack_words, unpack_integers, unpack_words
from echofall.llm.tallies import RESPONSE_SCHEMA, FAN_OUT, REQUEST_SCHEMA, ShardRouter
from echofall.llm.text_arrays import (
    to_list_array,
    byte_lengths,
    hashes,
    slices,
    dictionary_encode_words,
)
from echofall.storage.scratch import materialize

BYTES_PER_BLOCK = 6 << 20
TOKENS_PER_SHARD = 1_000_000

# Token ids start at 1, so that n-grams of different lengths never get the same key.
_END, _RARE, _FIRST_WORD = 1, 2, 3
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Vocabulary shards are sized in bytes, so long words produce more shards rather than larger ones.
_BYTES_PER_WORD = 8

_BLOCK_SCHEMA = """doc_ids array<bigint>, in_target array<boolean>, lengths array<int>, numbers binary,
    word_numbers binary, words binary, word_counts binary, word_bytes bigint"""
_LOSS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target, with
    no size limit. All other words are counted and scored as a single out-of-vocabulary token. Each
    estimate is smoothed towards the next lower-order estimate with ``prior`` pseudo-counts.
    """

    order: int = 2
    prior: float = 100.0
    min_count: int = 2


class _WordKeyCodec:
    """``ShardRouter`` key codec for words."""

    def hashes(self, words: pa.Array) -> np.ndarray:
        return hashes(words)

    def pack(self, words: pa.Array, order: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pack_words(words.take(order), sizes)

    def merge(self, blobs: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
        encoded = unpack_words(blobs).flatten().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class _NgramKeyCodec:
    """``ShardRouter`` key codec for n-grams. Each key is a matrix column of bit-packed token ids."""

    order: int
    token_bits: int

    @property
    def tokens_per_number(self) -> int:
        return 63 // self.token_bits

    @property
    def width(self) -> int:
        """The number of 64-bit integers needed to hold the token ids of the longest n-gram."""
        return (self.order - 1) // self.tokens_per_number + 1

    def hashes(self, keys: np.ndarray) -> np.ndarray:
        key_hashes = 0
        for component in keys:
            key_hashes = (key_hashes + component.astype(np.uint64)) * _GOLDEN_RATIO
        return key_hashes

    def pack(self, keys: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pack_integers(keys[:, order], sizes, as_steps=True)

    def merge(self, blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return _unique_with_inverse(unpack_integers(blobs, self.width, as_steps=True))


@dataclass(frozen=True)
class _ModelParams:
    """The small set of parameters of both models that every task needs."""

    settings: NgramSettings
    token_kinds: int
    target_tokens: int
    background_tokens: int
    keys: _NgramKeyCodec
    word_route: ShardRouter
    ngram_route: ShardRouter


def _pack(
    batches: Iterator[pa.RecordBatch], end_marks: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into one row per block, with its distinct words and their target counts.

    ``numbers`` holds the concatenated documents as 1-based dictionary indices, with 0 for an end
    marker. ``words`` is sorted by hash, and ``word_numbers`` holds each word's dictionary index.
    """
    for batch in batches:
        for block_slice in slices(batch["text"], block_size):
            documents = batch[block_slice]
            doc_indices, word_indices, words = dictionary_encode_words(
                pc.utf8_lower(documents["text"])
            )
            lengths = np.bincount(doc_indices, minlength=documents.num_rows) + end_marks
            local_ids = np.zeros(lengths.sum(), np.int32)
            local_ids[np.arange(len(doc_indices)) + doc_indices * end_marks] = (
                word_indices + 1
            )
            in_target = documents["in_target"].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            target_counts = np.bincount(word_indices[in_target], minlength=len(words))
            hash_order = np.argsort(hashes(words))
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(documents["doc_id"], [len(lengths)]),
                    "in_target": to_list_array(documents["in_target"], [len(lengths)]),
                    "lengths": to_list_array(lengths.astype(np.int32), [len(lengths)]),
                    "numbers": pack_integers([local_ids], [len(local_ids)]),
                    "word_numbers": pack_integers([hash_order + 1], [len(words)]),
                    "words": pack_words(words.take(hash_order), [len(words)]),
                    "word_counts": pack_integers(
                        [target_counts[hash_order]], [len(words)]
                    ),
                    "word_bytes": byte_lengths(words).sum(keepdims=True),
                }
            )


def _build_word_requests(
    batches: Iterator[pa.RecordBatch], route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = unpack_words(batch["words"][row : row + 1]).flatten()
            counts = unpack_integers(batch["word_counts"][row : row + 1], 1)
            yield from route.ask(
                batch["block"][row].as_py(), words, counts
            ).to_batches()


def _build_word_responses(
    questions: pa.Table, route: ShardRouter, min_count: int
) -> pa.Table:
    """Assign token ids to a shard's words, adding the shard's vocabulary size to each response."""
    word_counts = route.tally(questions)
    shard = questions["receiver"][0].as_py()
    in_vocabulary = word_counts.sums >= max(min_count, 1)
    # Interleave ids across shards, so that no shard needs to know another's vocabulary size.
    token_ids = (np.cumsum(in_vocabulary) - 1) * route.shards + shard + _FIRST_WORD
    responses = word_counts.answer(np.where(in_vocabulary, token_ids, _RARE))
    return responses.append_column(
        "known_words", pa.repeat(int(in_vocabulary.sum()), len(responses))
    )


class _ShardedVocabulary:
    """A vocabulary distributed across shards.

    ``answers`` holds the token ids for each block, ``kinds`` is the vocabulary size, and ``bits`` is
    the bit width of a token id.
    """

    def __init__(
        self, blocks: DataFrame, min_count: int, shard_size: int, fan_out: int
    ) -> None:
        word_bytes = blocks.agg(zeroifnull(F.sum("word_bytes"))).first()[0]
        num_shards = word_bytes // (shard_size * _BYTES_PER_WORD) + 1
        self.route = ShardRouter(_WordKeyCodec(), 1, num_shards, fan_out)
        words_df = blocks.filter("word_bytes > 0").select(
            "block", "words", "word_counts"
        )
        requests_df = words_df.mapInArrow(
            partial(_build_word_requests, route=self.route), REQUEST_SCHEMA
        )
        self.answers = self.route.round_trip(
            requests_df, partial(self._number_words, min_count)
        )

    def _number_words(self, min_count: int, questions: DataFrame) -> DataFrame:
        router = self.route
        responses_df = questions.groupBy("receiver").applyInArrow(
            lambda requests: _build_word_responses(requests, router, min_count),
            f"{RESPONSE_SCHEMA}, known_words bigint",
        )
        responses_df = materialize(responses_df, "words")
        shard_sizes_df = responses_df.groupBy("receiver").agg(
            F.max("known_words").alias("size")
        )
        num_words, max_shard_size = shard_sizes_df.agg(
            zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
        ).first()
        self.kinds = num_words + _FIRST_WORD - 1
        self.bits = (max_shard_size * router.shards + _FIRST_WORD - 1).bit_length()
        return responses_df.drop("known_words")


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``keys`` and each input column's index among them."""
    if len(keys) > 1:
        unique_keys, inverse = np.unique(keys, return_inverse=True, axis=1)
        return unique_keys, inverse.ravel()
    # Fast path: sorting a 1-D array is many times faster.
    unique_keys, inverse = np.unique(keys[0], return_inverse=True)
    return unique_keys[np.newaxis], inverse


class _BlockNgrams:
    """The n-grams of one block.

    Each column of ``keys`` is a distinct n-gram. For each n-gram length, ``places`` holds the index
    of the key that ends at each token. Documents are treated as circular: the end markers are also
    the context of the first word, so every n-gram's context count equals its occurrence count.
    """

    def __init__(
        self, block: pa.Table, vocabulary: pa.Table, model: _ModelParams
    ) -> None:
        self.lengths, in_target = (
            block[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("lengths", "in_target")
        )
        (indices,) = unpack_integers(block["numbers"], 1)
        token_ids = np.full(indices.max() + 1, _END, np.int64)
        token_ids[unpack_integers(block["word_numbers"], 1)] = (
            model.word_route.read_by_hash(vocabulary)
        )
        token_ids = token_ids[indices]

        end_offsets = np.cumsum(self.lengths)
        self.rows = np.repeat(np.arange(len(end_offsets)), self.lengths)
        self.in_target = in_target[self.rows]
        self.previous = np.arange(len(token_ids)) - 1
        self.previous[end_offsets - self.lengths] = end_offsets - 1

        keys = np.zeros((model.keys.width, len(token_ids)), np.int64)
        keys_by_order = []
        key_indices = []
        for lag in range(model.settings.order):
            component, slot = divmod(lag, model.keys.tokens_per_number)
            keys[component] |= token_ids << slot * model.keys.token_bits
            token_ids = token_ids[self.previous]
            unique_keys, indices = _unique_with_inverse(keys)
            key_indices.append(
                indices + sum(lower_order.shape[1] for lower_order in keys_by_order)
            )
            keys_by_order.append(unique_keys)
        self.keys = np.concatenate(keys_by_order, axis=1)
        self.places = key_indices
        self.size = self.keys.shape[1]

    def counts(self, selection: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each key that end at one of the selected tokens."""
        counts = (
            np.bincount(key_indices[selection], minlength=self.size)
            for key_indices in self.places
        )
        return sum(counts).astype(np.int32)

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram that ends at each token."""
        _, inverse = np.unique(self.rows * self.size + key_indices, return_inverse=True)
        return np.bincount(inverse)[inverse]


def _build_ngram_requests(
    block: pa.Table, vocabulary: pa.Table, model: _ModelParams
) -> pa.Table:
    ngrams = _BlockNgrams(block, vocabulary, model)
    counts = np.stack([ngrams.counts(ngrams.in_target), ngrams.counts(slice(None))])
    return model.ngram_route.ask(block["block"][0].as_py(), ngrams.keys, counts)


def _aggregate_ngram_counts(questions: DataFrame, route: ShardRouter) -> DataFrame:
    def aggregate_shard(requests: pa.Table) -> pa.Table:
        ngram_counts = route.tally(requests)
        return ngram_counts.answer(ngram_counts.sums)

    return questions.groupBy("receiver").applyInArrow(aggregate_shard, RESPONSE_SCHEMA)


def _compute_block_losses(
    block: pa.Table, responses: pa.Table, model: _ModelParams
) -> pa.Table:
    """Compute the target and background loss of each document in a block.

    Rows of ``responses`` flagged ``about_words`` hold token ids; the rest hold global n-gram counts.
    """
    is_word_response = responses["about_words"]
    prior = model.settings.prior
    ngrams = _BlockNgrams(block, responses.filter(is_word_response), model)
    doc_counts_by_order = [
        ngrams.own_counts(key_indices) for key_indices in ngrams.places
    ]
    target_counts, background_counts = model.ngram_route.read(
        ngrams.keys, responses.filter(pc.invert(is_word_response))
    )

    def compute_mean_loss(
        global_counts: np.ndarray, total_tokens: int, in_training_set: np.ndarray | bool
    ) -> np.ndarray:
        probability = 1 / model.token_kinds
        context_counts = total_tokens - ngrams.lengths[ngrams.rows] * in_training_set
        for key_indices, doc_counts in zip(ngrams.places, doc_counts_by_order):
            counts = global_counts[key_indices] - doc_counts * in_training_set
            probability = (counts + prior * probability) / (context_counts + prior)
            context_counts = counts[ngrams.previous]
        return np.bincount(ngrams.rows, -np.log2(probability)) / ngrams.lengths

    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": ngrams.lengths.astype(np.int64),
            "target_loss": compute_mean_loss(
                target_counts, np.int64(model.target_tokens), ngrams.in_target
            ),
            "background_loss": compute_mean_loss(
                background_counts, np.int64(model.background_tokens), True
            ),
        }
    )


def cross_entropy_difference(
    documents_df: DataFrame,
    in_target: Column,
    settings: NgramSettings = NgramSettings(),
    block_size: int = BYTES_PER_BLOCK,
    shard_size: int = TOKENS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each ``doc_id, text`` row; lower scores are more similar to the target rows.

    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    their difference as ``score``. Scoring is leave-one-out: a document's own n-grams are subtracted
    from both models, so being in the target gives it no advantage. Texts are never truncated.

    Tokens are the lowercased words plus ``order - 1`` end markers (at least one); a null or empty
    text has only end markers. A null ``in_target`` is treated as false. Duplicate rows and null ids
    are counted and scored like any other row. With no target rows, the target model is uniform.
    ``block_size`` and ``shard_size`` bound a task's memory, and ``fan_out`` bounds its messages. None
    of them affects the result.
    """
    labelled_df = documents_df.select(
        col("doc_id").cast("bigint"),
        "text",
        in_target.eqNullSafe(True).alias("in_target"),
    )
    pack_blocks = partial(
        _pack, end_marks=max(settings.order - 1, 1), block_size=block_size
    )
    # XXH64 is a bijection on 64-bit integers, so this spreads the ids out without collisions.
    block_id = xxhash64(monotonically_increasing_id())
    blocks_df = materialize(
        labelled_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA).withColumn(
            "block", block_id
        ),
        "blocks",
    )
    vocabulary = _ShardedVocabulary(blocks_df, settings.min_count, shard_size, fan_out)
    doc_lengths_df = blocks_df.select(inline(arrays_zip("in_target", "lengths")))
    token_counts = dict(doc_lengths_df.groupBy("in_target").sum("lengths").collect())
    total_tokens = sum(token_counts.values())
    key_codec = _NgramKeyCodec(settings.order, vocabulary.bits)
    router = ShardRouter(key_codec, 2, total_tokens // shard_size + 1, fan_out)
    model = _ModelParams(
        settings,
        vocabulary.kinds,
        token_counts.get(True, 0),
        total_tokens,
        key_codec,
        vocabulary.route,
        router,
    )

    grouped_blocks = blocks_df.drop("words", "word_counts", "word_bytes").groupBy(
        "block"
    )
    requests = grouped_blocks.cogroup(vocabulary.answers.groupBy("sender"))
    requests = requests.applyInArrow(
        lambda block, block_vocabulary: _build_ngram_requests(
            block, block_vocabulary, model
        ),
        REQUEST_SCHEMA,
    )
    ngram_counts_df = router.round_trip(
        requests, partial(_aggregate_ngram_counts, route=router)
    )
    responses_df = ngram_counts_df.withColumn("about_words", lit(False))
    responses_df = responses_df.unionByName(
        vocabulary.answers.withColumn("about_words", lit(True))
    )
    losses = grouped_blocks.cogroup(responses_df.groupBy("sender"))
    losses = losses.applyInArrow(
        lambda block, responses: _compute_block_losses(block, responses, model),
        _LOSS_SCHEMA,
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))
