"""Tests that byte-pair encoding matches tiktoken and that decoding restores the original bytes."""

import os
import random
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echofall.llm import bpe
from echofall.llm.bpe_words import SPLIT_PATTERN, WordSplitter, character_kinds
from tests.llm.conftest import make_reference_encoder
from tests.llm.rows import make_df, generate_text, with_clashing_columns

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
SPLITTER = WordSplitter(SPLIT_PATTERN, character_kinds())
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "I'll say it's 3.14159, they'd've DON'T",
    "  leading\n\n\ntrailing \t \r\n ",
    "<|endoftext|> is only text here",
    "naïve café Straße 雨量レーダー 🌧️👩‍👩‍👧 \x00\x1c\x85\xa0 ",
    "aaaaaaa abababab ....... 0000000",
    "a" * 20_001,
    generate_text(1, 30_000),
    generate_text(2, 5_000).replace(" ", ""),
]


def assert_matches_reference_encoder(spark, vocabulary, rows, **options):
    encoded_df = bpe.encode(
        with_clashing_columns(make_df(spark, rows)), vocabulary, **options
    )
    actual = encoded_df.select("*", bpe.decode("ids", vocabulary.pieces)).collect()
    encode = make_reference_encoder(vocabulary)
    assert Counter(
        (doc_id, tuple(ids), bytes(text)) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_edge_case_texts_and_ids_with_small_block_size(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [chr(code) for code in range(0x2FFFF) if not 0xD800 <= code <= 0xDFFF]
    random_texts = [
        "".join(rng.choices(alphabet[:limit], k=3000)) for limit in (128, 0x3000, None)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    assert_matches_reference_encoder(spark, vocabulary, rows, block_size=100)


def test_encodes_megabyte_long_word(spark, vocabulary):
    letters = "".join(
        random.Random(0).choices(string.ascii_lowercase + "é雨", k=1_000_000)
    )
    assert_matches_reference_encoder(
        spark, vocabulary, [(0, "before"), (1, f"a {letters} z"), (2, "after")]
    )


def test_encodes_every_token_of_multilingual_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.Vocabulary.load(path)
    words = [piece.decode(errors="ignore") for piece in vocabulary.pieces]
    assert_matches_reference_encoder(
        spark, vocabulary, [(0, "\n".join(words)), (1, "".join(words[::3]))]
    )


def reference_split_words(texts):
    """Return tiktoken's regex matches. With every substring a token, each match is one token."""
    spans = (
        (text, bounds)
        for text in texts
        for bounds in combinations(range(len(text) + 1), 2)
    )
    substrings = sorted({" ", *(text[start:end] for text, (start, end) in spans)})
    encode = make_reference_encoder(bpe.Vocabulary(tuple(map(str.encode, substrings))))
    return [[substrings[rank] for rank in encode(text)] for text in texts]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.text("'  \n\xa0\x1cstrevmldé7.雨🌧") | st.text(), max_size=6))
def test_word_splitter_matches_reference(texts):
    actual = SPLITTER.split(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == reference_split_words(texts)


def test_custom_pattern_with_distinct_words_over_block_limit(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "DISTINCT_WORDS_PER_BLOCK", 50)
    rows = [
        (doc_id, f"{generate_text(doc_id, 10 * doc_id)} 1234567")
        for doc_id in range(30)
    ]
    assert_matches_reference_encoder(
        spark, bpe.Vocabulary(vocabulary.pieces, r"\d{1,3}|\s|[^\d\s]+"), rows
    )


def test_merges_apply_by_rank_then_left_to_right(spark):
    vocabulary = bpe.Vocabulary((*SINGLE_BYTES, b"bc", b"ab", b"aa", b"abc"))
    encoded_df = bpe.encode(
        make_df(spark, [(0, "abc"), (1, "aaab"), (2, "aaa")]), vocabulary
    )
    assert dict(encoded_df.collect()) == {0: [259], 1: [258, 257], 2: [258, ord("a")]}


def test_rejects_token_unreachable_by_merges(spark):
    with pytest.raises(ValueError, match="abc"):
        bpe.encode(make_df(spark, []), bpe.Vocabulary((*SINGLE_BYTES, b"abc")))


def test_decode_skips_unknown_ids(spark):
    df = make_df(spark, [([1, 9, None, -1, 0],), (None,)], "ids array<int>")
    decoded = df.select(bpe.decode("ids", [b"\xa9", b"\xc3"])).collect()
    assert [row[0] for row in decoded] == ["é".encode(), None]


def test_encodes_empty_table_without_shuffle(spark, vocabulary):
    encoded_df = bpe.encode(make_df(spark, []), vocabulary)
    assert encoded_df.collect() == []
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()


def test_splits_recent_unicode_letters_and_digits_like_tiktoken(spark, vocabulary):
    # Characters that only recent versions of Unicode classify as letters or digits.
    texts = [f"a{char}'s 1{char}'ll {char}." for char in "՘࢏౜\U00011de0\U000323b0"]
    actual = bpe.encode(make_df(spark, list(enumerate(texts))), vocabulary).collect()
    assert dict(actual) == dict(
        enumerate(map(make_reference_encoder(vocabulary), texts))
    )
