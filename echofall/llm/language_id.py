"""Language identification by cross-parsing entropy, based on Ziv and Merhav (1993).

Each language has a reference text, stored as a suffix automaton. A text is greedily parsed into the
longest phrases that occur in each reference, and the language with the fewest phrases is predicted.
Longer references produce longer matches, so each phrase is weighted by the number of bits needed to
encode a pointer into the reference.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from echofall.llm.suffix_automaton import build_parser, count_phrases
from echofall.llm.text_arrays import byte_lengths, slices

UNDETERMINED = "und"

_LENGTH_BITS = 8
_BUCKETS_PER_EXCERPT = 4
# Matches any separator between words except a single space, which needs no replacement.
_NON_LETTER_PATTERN = r"[^\pL\pM]{2,}|[^\pL\pM ]"


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and delimit their words with single spaces.

    Punctuation, symbols and digits are dropped because they say little about the language.
    """
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, texts.fill_null(""), space, space)
    return pc.replace_substring_regex(pc.utf8_lower(padded), _NON_LETTER_PATTERN, " ")


def _predict(
    texts: pa.Array, languages: list[str], phrase_costs: np.ndarray, parsers: list
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    normalised = _normalise_texts(texts)
    phrase_counts = count_phrases(normalised, parsers)
    weighted_counts = phrase_counts * phrase_costs
    top_prob = 1 / np.exp(
        weighted_counts.min(axis=1, keepdims=True) - weighted_counts
    ).sum(axis=1)
    match_quality = np.minimum(
        2 - 2 * phrase_counts.min(axis=1) / byte_lengths(normalised), 1
    )
    top_lang = pa.array(languages).take(weighted_counts.argmin(axis=1))
    fields = [
        pc.if_else(has_letter, top_lang, UNDETERMINED),
        pc.if_else(has_letter, top_prob * match_quality, 0.0),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def build_reference_texts(
    labelled: DataFrame, excerpts: int, excerpt_length: int
) -> dict[str, str]:
    """Build a reference text per ``lang`` from excerpts of up to ``excerpts`` distinct texts.

    Languages are ordered by descending row count. Each language's texts are hashed into a fixed
    number of buckets and one text is sampled per bucket, so neither a common language nor a heavily
    duplicated text becomes a hot key.
    """
    text_hash = xxhash64("text")
    num_buckets = _BUCKETS_PER_EXCERPT * excerpts
    start = pmod(text_hash, greatest(length("text") - excerpt_length + 1, lit(1))) + 1
    excerpt = substring("text", start.cast("int"), excerpt_length)
    samples = (
        labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", pmod("draw", lit(num_buckets)))
        .agg(F.min(struct("draw", "excerpt")).alias("first"), count("*").alias("rows"))
        .select("lang", "first.*", "rows")
        .collect()
    )
    counts, texts = Counter(), defaultdict(list)
    for lang, _, text, row_count in sorted(samples):
        counts[lang] += row_count
        texts[lang].append(text)
    return {lang: " ".join(texts[lang][:excerpts]) for lang, _ in counts.most_common()}


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model holding the languages, their relative phrase costs and their automata."""

    languages: list[str]
    phrase_costs: np.ndarray
    parsers: Broadcast

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        excerpts: int = 800,
        excerpt_length: int = 80,
        total_excerpts: int = 8000,
    ) -> LanguageIdentifier:
        """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Any number of languages is supported. The training sample is bounded: for each language, up
        to ``excerpts`` texts are sampled by hash and each contributes ``excerpt_length``
        characters. With many languages, ``total_excerpts`` is split evenly, with at least one per
        language. For alphabetic scripts, the automata use about 16 KB per excerpt.
        """
        (num_languages,) = labelled.agg(count_distinct("lang")).first()
        language_quota = max(total_excerpts // max(num_languages, 1), 1)
        texts = build_reference_texts(
            labelled, min(excerpts, language_quota), excerpt_length
        )
        references = _normalise_texts(pa.array(texts.values(), pa.string()))
        references = references.cast(pa.binary()).to_pylist()
        phrase_bits = (
            np.log2([len(reference) for reference in references]) + _LENGTH_BITS
        )
        parsers = labelled.sparkSession.sparkContext.broadcast(
            list(map(build_parser, references))
        )
        return cls(list(texts), phrase_bits / phrase_bits.max(initial=1), parsers)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and a ``score`` in [0, 1], based only on the full text.

        The score is the top softmax probability over the weighted phrase counts. It is scaled down
        to 0 as the mean phrase length drops from two bytes to one, as happens for an unseen script.
        Ties go to the language with more labelled rows. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        languages = self.languages
        costs = self.phrase_costs
        parsers = self.parsers

        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = slices(texts) or [slice(None)]
            return pa.concat_arrays(
                [
                    _predict(texts[chunk], languages, costs, parsers.value)
                    for chunk in chunks
                ]
            )

        identify_udf = arrow_udf(
            identify_language, "struct<lang_pred: string, score: double>"
        )
        # Mark the UDF nondeterministic, or the optimiser would evaluate it once per accessed field.
        return identify_udf.asNondeterministic()(text)

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.0
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in a known language and scores at least ``min_score``."""
        return (
            documents.select(
                struct("*").alias("row"), self.predict("text").alias("found")
            )
            .filter(
                (col("found.lang_pred") != UNDETERMINED)
                & (col("found.score") >= min_score)
            )
            .select("row.*")
        )
