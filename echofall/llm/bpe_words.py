"""Pre-tokenization: split texts into the words that byte-pair encoding processes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from echofall.llm.text_arrays import get_concatenated_bytes

# The default split pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _WHITE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of each code point, according to tiktoken's Unicode version.

    The ``regex`` package may recognise thousands of newer letters and digits, so it would split
    text around them differently from tiktoken, whose rank files we use.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(len(code_points), _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _DIGIT: r"\p{N}",
        _WHITE: r"\s",
    }.items():
        # Without merges, an encoder just returns the bytes that its pattern matches.
        matcher = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, bytes(matcher.encode_ordinary(characters)).decode()))
        ] = char_class
    return char_classes


class WordSplitter:
    """Splits texts into all matches of a split pattern.

    Matches of the default pattern depend only on adjacent characters and their classes, so they are
    computed in vectorized form, without a Python object per word. Any other pattern falls back to
    the ``regex`` package, one text at a time.

    The result of ``character_kinds`` is passed in because a cached function cannot be serialized
    with a task.
    """

    def __init__(self, pattern: str, char_classes: np.ndarray) -> None:
        self._pattern = regex.compile(pattern)
        self._kinds = char_classes

    def _word_starts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts: one entry per code point, plus the end of the last text."""
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_offsets] = True
        char_classes = self._kinds.take(code_points)
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run; if it is a space, it joins the next word.
        is_last_whitespace = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_text_start[1:-1]
        )
        is_word_start[:-2] |= is_last_whitespace
        is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words. ``texts`` must not contain nulls."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return pa.array(
                map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.string())
            )
        utf8_bytes = get_concatenated_bytes(texts)
        code_points = np.frombuffer(str(utf8_bytes, "utf-8").encode("utf-32-le"), "<u4")
        # Every non-continuation byte starts a character; keep only those that also start a word.
        is_start = np.append(utf8_bytes & 0xC0 != 0x80, True)
        is_start[is_start.copy()] = self._word_starts(
            code_points, _lengths_to_offsets(pc.utf8_length(texts))
        )
        word_offsets = np.flatnonzero(is_start).astype(np.int32)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(utf8_bytes)
        words = pa.StringArray.from_buffers(len(word_offsets) - 1, *buffers)
        list_offsets = np.searchsorted(
            word_offsets, _lengths_to_offsets(pc.binary_length(texts))
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), words)


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
