"""Text quality classifier: a naive Bayes SVM (NBSVM) over hashed binary n-gram features.

N-grams are extracted from both words and word shapes. A shape encodes a word's punctuation, its
pattern of capitals and digits, and whether it repeats the previous word. This captures all-caps
text, symbol noise, menus and repeated words regardless of vocabulary or language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from echofall.llm import nbsvm
from echofall.llm.text_arrays import (
    to_list_array,
    hashes,
    slices,
    sorted_distinct,
    dictionary_encode_words,
)

_FEATURE_BITS = 20
_WORD_ORDER, _SHAPE_ORDER = 2, 3
_CALIBRATION_FOLDS = 3
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Word shape placeholders for sequences of lowercase letters, uppercase letters and digits.
_SHAPE_REPLACEMENTS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}


@dataclass(frozen=True)
class QualitySettings:
    """Training sample limits (documents and bytes) and the SVM cost of a margin violation."""

    max_examples: int = 10_000
    max_bytes: int = 64 << 20
    cost: float = 1.0


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) pairs. Null texts have no features."""
    row_ids, word_ids, vocabulary = dictionary_encode_words(texts)
    shapes = vocabulary
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    has_previous = np.diff(row_ids, prepend=-1) == 0
    is_repeat = has_previous & (np.roll(word_ids, 1) == word_ids)
    word_tokens = hashes(pc.utf8_lower(vocabulary))[word_ids]
    shape_tokens = (
        ~hashes(shapes.dictionary)[shapes.indices.to_numpy()[word_ids]] + is_repeat
    )

    packed_pairs = []
    for feature_type, tokens, order in (
        (0, word_tokens, _WORD_ORDER),
        (1, shape_tokens, _SHAPE_ORDER),
    ):
        ngrams = np.zeros_like(tokens)
        for _ in range(order):
            ngrams = (np.roll(ngrams, 1) * has_previous + tokens) * _GOLDEN_RATIO
            features = (ngrams >> 64 - _FEATURE_BITS).view(np.int64) & ~1 | feature_type
            packed_pairs.append(sorted_distinct(row_ids << _FEATURE_BITS | features))
    return np.divmod(sorted_distinct(np.concatenate(packed_pairs)), 2**_FEATURE_BITS)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    feature_lists = []
    for chunk in slices(texts):
        row_ids, features = extract_ngram_features(texts[chunk])
        feature_counts = np.bincount(row_ids, minlength=chunk.stop - chunk.start)
        feature_lists.append(to_list_array(features.astype(np.int32), feature_counts))
    return pa.concat_arrays(feature_lists)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: QualitySettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels for a hash-based sample. Only sampled IDs are joined to texts."""
    majority_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((avg("label") >= 0.5).alias("label"))
    )
    doc_sizes = documents.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    sampled_rows = (
        majority_labels.join(doc_sizes.fillna({"bytes": 0}), "doc_id")
        .filter(col("bytes") <= settings.max_bytes)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(settings.max_examples)
    )
    cumulative_bytes = accumulate(row.bytes for row in sampled_rows)
    sampled_rows = [
        row
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= settings.max_bytes
    ]
    sampled_labels = pa.table(
        {
            "doc_id": pa.array([row.doc_id for row in sampled_rows], pa.int64()),
            "label": pa.array([row.label for row in sampled_rows], pa.bool_()),
        }
    )
    features = arrow_udf(_extract_feature_lists, "array<int>")("text")
    sample = (
        documents.select("doc_id", "text")
        .join(
            broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "doc_id"
        )
        .distinct()
        .select(
            "doc_id",
            xxhash64("text").alias("draw"),
            "label",
            features.alias("features"),
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    examples = [feature_list.values.to_numpy() for feature_list in sample["features"]]
    return examples, sample["label"].to_numpy().astype(bool)


def _fit_linear(examples: list[np.ndarray], labels: np.ndarray, cost: float) -> tuple:
    ratios = nbsvm.log_count_ratios(examples, labels, 2**_FEATURE_BITS)
    return ratios, *nbsvm.fit_linear_svm(examples, labels, ratios, cost)


def _compute_out_of_fold_margins(
    examples: list[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return each example's margin from a model trained on the other folds."""
    margins = np.zeros(len(examples))
    for holdout_idx in filter(
        len, np.array_split(np.arange(len(examples)), _CALIBRATION_FOLDS)
    ):
        train_idx = np.delete(np.arange(len(examples)), holdout_idx)
        model = _fit_linear([examples[i] for i in train_idx], labels[train_idx], cost)
        row_ids = np.repeat(
            np.arange(len(holdout_idx)), [len(examples[i]) for i in holdout_idx]
        )
        features = np.concatenate([examples[i] for i in holdout_idx])
        margins[holdout_idx] = nbsvm.compute_margins(
            row_ids, features, len(holdout_idx), model
        )
    return margins


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size linear model with Platt scaling parameters that map margins to log odds."""

    linear: Broadcast
    slope: float
    offset: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityClassifier:
        """Train on the ``text`` of a bounded sample of documents whose ``doc_id`` has a ``label``.

        Labels other than 0 and 1, null IDs and labels without a matching document are ignored.
        Conflicting labels are resolved by majority vote, with ties going to 1. Duplicate documents
        count once. With no examples every score is 0.5; with a single class, every score is biased
        toward that class.
        """
        examples, targets = _sample_training_data(documents, labels, settings)
        calibration = nbsvm.fit_platt_scaling(
            _compute_out_of_fold_margins(examples, targets, settings.cost), targets
        )
        model = _fit_linear(examples, targets, settings.cost)
        return cls(documents.sparkSession.sparkContext.broadcast(model), *calibration)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text; null or empty text uses only the bias."""
        model = self.linear
        slope = self.slope
        offset = self.offset

        def score_quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for chunk in slices(texts):
                num_rows = chunk.stop - chunk.start
                margins[chunk] = nbsvm.compute_margins(
                    *extract_ngram_features(texts[chunk]), num_rows, model.value
                )
            return pa.array(nbsvm.sigmoid(slope * margins + offset))

        # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each reference.
        return arrow_udf(score_quality, "double").asNondeterministic()(text)
