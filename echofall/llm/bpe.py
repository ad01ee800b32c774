"""Byte-level byte-pair encoding (BPE), with merging and decoding done by Spark expressions.

Each task splits its texts into words and groups them into blocks of bounded size. Merges are
applied once per distinct word in a block, and each text then looks up its words' tokens by index.
There is no shuffle, so frequent words do not cause data skew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    inline,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from echofall.functions.arrow import get_list_offsets
from echofall.llm.bpe_merges import WORD_TYPE, WordPacker, apply_bpe_merges, token_ids
from echofall.llm.bpe_words import SPLIT_PATTERN, WordSplitter, character_kinds
from echofall.llm.expressions import bind_once, large_literal, or_empty
from echofall.llm.text_arrays import to_list_array, byte_lengths, slices

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Soft limits: a block ends with the first row that takes it past either one.
BYTES_PER_BLOCK = 16 << 20
DISTINCT_WORDS_PER_BLOCK = 500_000

_BYTES_PER_SPLIT = 128 << 10


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (which is also the token id), plus the pre-tokenization pattern.

    The ranks must come from BPE training: all 256 bytes are tokens, and every other token ranks
    after the two tokens it was merged from.
    """

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with a base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = map(bytes.split, rank_file.read_bytes().splitlines())
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(tuple(pieces[rank] for rank in range(len(pieces))), pattern)


def _count_rows_before_limit(offsets: np.ndarray, limit: int) -> int:
    """Count the rows whose start offset is below ``limit``, returning at least 1."""
    return max(int(np.searchsorted(offsets[:-1], limit)), 1)


def _number_words(
    texts: pa.Array, splitter: WordSplitter, packer: WordPacker
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, dictionary-encoded by first occurrence, and the word count of each text."""
    parts = [
        splitter.split(texts[part])
        for part in slices(texts, _BYTES_PER_SPLIT) or [slice(0)]
    ]
    parts = list(map(packer.cut_long_words, parts))
    encoded = pa.chunked_array([part.values for part in parts]).dictionary_encode()
    return encoded.combine_chunks(), np.concatenate(
        [part.value_lengths() for part in parts]
    )


def _build_first_block(
    batch: pa.RecordBatch, splitter: WordSplitter, packer: WordPacker, size: int
) -> pa.RecordBatch:
    """Pack the leading rows of a batch into a single-row block.

    The block holds the distinct words, each text as word indices, and the pass-through values.
    """
    texts = batch["texts"].flatten()
    text_offsets = get_list_offsets(batch["texts"])
    num_rows = _count_rows_before_limit(
        np.append(0, np.cumsum(byte_lengths(texts)))[text_offsets], size
    )
    words, words_per_text = _number_words(
        texts[: text_offsets[num_rows]], splitter, packer
    )
    word_indices = words.indices.to_numpy()
    word_offsets = np.append(0, np.cumsum(words_per_text))
    if len(words.dictionary) > DISTINCT_WORDS_PER_BLOCK:
        overflow_pos = np.argmax(word_indices == DISTINCT_WORDS_PER_BLOCK)
        num_rows = _count_rows_before_limit(
            word_offsets[text_offsets[: num_rows + 1]], overflow_pos
        )
    num_texts = text_offsets[num_rows]
    word_indices = word_indices[: word_offsets[num_texts]]
    indices_by_text = to_list_array(word_indices, words_per_text[:num_texts])
    columns = {
        "words": packer.pack(words.dictionary[: word_indices.max(initial=-1) + 1]),
        "numbers": to_list_array(
            indices_by_text, np.diff(text_offsets[: num_rows + 1])
        ),
        "carried": batch["carried"][:num_rows],
    }
    return pa.record_batch(
        {name: to_list_array(v, [len(v)]) for name, v in columns.items()}
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
    splitter: WordSplitter,
    packer: WordPacker,
    size: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        while batch.num_rows:
            block = _build_first_block(batch, splitter, packer, size)
            yield block
            batch = batch[len(block["carried"][0]) :]
            # Release unused memory, since the worker is mostly idle while Spark applies the merges.
            pa.default_memory_pool().release_unused()


def encode_segments(
    df: DataFrame,
    segments: Column,
    carried: Column,
    vocabulary: Vocabulary,
    block_size: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Encode each text in ``segments`` independently.

    Returns the pass-through column ``carried`` and the array column ``segment_ids``.
    """
    texts_df = df.select(
        transform(segments, or_empty).alias("texts"), carried.alias("carried")
    )
    schema = StructType.fromDDL(
        f"words array<{WORD_TYPE}>, numbers array<array<array<int>>>"
    )
    schema.add("carried", ArrayType(texts_df.schema["carried"].dataType))
    splitter = WordSplitter(vocabulary.pattern, character_kinds())
    packer = WordPacker(vocabulary.pieces)
    build_blocks = partial(
        _iter_blocks, splitter=splitter, packer=packer, size=block_size
    )

    def assemble_rows(word_tokens: Column) -> Column:
        def join_tokens(word_indices: Column) -> Column:
            return array_join(
                transform(word_indices, lambda index: word_tokens[index]), ""
            )

        def build_row(carried_value: Column, indices_by_text: Column) -> Column:
            tokens = transform(indices_by_text, join_tokens)
            return struct(carried_value.alias("carried"), tokens.alias("tokens"))

        return zip_with("carried", "numbers", build_row)

    return (
        texts_df.mapInArrow(build_blocks, schema)
        .select(
            inline(
                bind_once(apply_bpe_merges("words", vocabulary.pieces), assemble_rows)
            )
        )
        .select("carried", transform("tokens", token_ids).alias("segment_ids"))
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_size: int = BYTES_PER_BLOCK
) -> DataFrame:
    """Tokenize each row's ``text``, returning its ``doc_id`` and token ``ids``.

    Null or empty texts produce no tokens, and special tokens are encoded as ordinary text. Rows are
    independent, so null and duplicate ids pass through. A larger ``block_size`` uses more memory
    but merges the same word less often; it never changes the result.

    Texts and words are never truncated. Long words are merged in chunks, split only at positions
    that no token spans. A word with no such position is scanned once per distinct token in it.
    """
    segments = array("text")
    encoded_df = encode_segments(
        documents, segments, col("doc_id"), vocabulary, block_size
    )
    return encoded_df.select(
        col("carried").alias("doc_id"), col("segment_ids")[0].alias("ids")
    )


def decode(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Decode token ids to bytes, skipping null and unknown ids. A null array returns null."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in pieces]
    # A piece may be a partial UTF-8 character. Casts and array_join copy bytes without validation.
    lookup = large_literal(base64_pieces, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token: get(lookup, token)), "").cast(
        "binary"
    )
