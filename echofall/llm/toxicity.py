"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Based on Wang and Manning (2012). Character n-grams need no tokenization and still match inflected,
compound or misspelt words. Features are binary presence indicators and are not normalised by text
length, so a few abusive words carry the same weight in a long document as in a short one.

N-gram counting and model fitting run in Spark. The driver holds only the model, which has at most
``max_features`` weights, and scoring needs no shuffle.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    exp,
    lit,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from echofall.llm.expressions import or_empty
from echofall.llm.text_arrays import (
    to_list_array,
    get_concatenated_bytes,
    slices,
    sorted_distinct,
)
from echofall.storage import files
from echofall.storage.scratch import materialize

log = logging.getLogger(__name__)

_FEATURE_BITS = 22
_FEATURE_COUNT = 1 << _FEATURE_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
# Hashing one window at a time keeps the intermediate arrays in the CPU cache.
_WINDOW_CHARACTERS = 1 << 16
_MODEL_ARRAYS = ("features", "ratios", "coefficients")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    Training uses at most ``max_examples`` labelled ids, sampled by hash. Feature selection keeps up
    to ``max_features`` n-grams of ``shortest`` to ``longest`` characters whose chi-square statistic
    against the label is at least ``min_evidence``. About one n-gram in 20 million reaches 30 by
    chance. ``penalty`` is the L2 regularisation strength.

    N-grams whose absolute log-count ratio is below ``min_ratio`` are dropped. Once scaled by that
    ratio they barely affect the score, but Spark's solver divides each feature by its standard
    deviation, which makes their effective penalty so steep that the other weights stop converging.
    """

    max_examples: int = 20_000
    shortest: int = 3
    longest: int = 5
    max_features: int = 20_000
    min_evidence: float = 30.0
    min_ratio: float = 0.25
    penalty: float = 1e-3
    max_iterations: int = 300


def _pad_text(text: Column | str) -> Column:
    """Pad the text with spaces so that its first and last words are delimited like the others."""
    return concat(lit(" "), make_valid_utf8(or_empty(text)), lit(" "))


def extract_character_ngrams(
    texts: pa.Array, settings: ToxicitySettings, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, n-gram hash) pairs, filtered by the ``wanted`` mask if given.

    Texts are lowercased, and control characters such as line breaks are treated as spaces.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        str(get_concatenated_bytes(lowercased), "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = np.append(0, np.cumsum(pc.utf8_length(lowercased)))
    packed_pairs = [np.zeros(0, np.int64)]
    for start in range(0, len(code_points), _WINDOW_CHARACTERS):
        end = start + _WINDOW_CHARACTERS + settings.longest - 1
        window = np.maximum(code_points[start:end], _SPACE)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets.clip(start, end)))
        hashes = np.zeros(len(window) + 1, np.uint64)
        for length in range(1, settings.longest + 1):
            hashes = (hashes[:-1] + window[length - 1 :]) * _GOLDEN_RATIO
            if length >= settings.shortest:
                features = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
                within_row = rows[: len(features)] == rows[length - 1 :]
                positions = np.flatnonzero(
                    within_row if wanted is None else within_row & wanted[features]
                )
                packed_pairs.append(
                    sorted_distinct(
                        rows[positions] << _FEATURE_BITS | features[positions]
                    )
                )
    return np.divmod(sorted_distinct(np.concatenate(packed_pairs)), _FEATURE_COUNT)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled documents and return each distinct text with its majority ``label``."""
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    doc_labels = (
        labels.filter(col("label").isin(0, 1)).groupBy("doc_id").agg(majority_label)
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(
        texts.groupBy(_pad_text("text").alias("text")).agg(majority_label), "examples"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in a partition's clean and toxic examples."""
    counts = np.zeros((2, _FEATURE_COUNT), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_slice in slices(batch["text"]):
            rows, features = extract_character_ngrams(
                batch["text"][row_slice], settings
            )
            flat_indices = labels[row_slice][rows] * _FEATURE_COUNT + features
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_discriminative_ngrams(
    examples: DataFrame, num_clean: int, num_toxic: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select n-grams by chi-square and return their sorted hashes with their log-count ratios."""
    clean = col("clean").cast("double")
    toxic = col("toxic").cast("double")
    count_partition = partial(_count_ngrams, settings=settings)
    counts = materialize(
        examples.mapInArrow(count_partition, "feature bigint, clean int, toxic int")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "ngram-counts",
    )
    clean_total, toxic_total = counts.agg(F.sum(clean + 1), F.sum(toxic + 1)).first()
    ratio = F.log((toxic + 1) / toxic_total) - F.log((clean + 1) / clean_total)

    num_examples = num_clean + num_toxic
    chi_square = try_divide(
        num_examples * (toxic * num_clean - clean * num_toxic) ** 2,
        (clean + toxic) * (num_examples - clean - toxic) * num_clean * num_toxic,
    )
    selected = (
        counts.filter(
            (chi_square >= settings.min_evidence) & (F.abs(ratio) >= settings.min_ratio)
        )
        .orderBy(chi_square.desc(), "feature")
        .limit(settings.max_features)
        .select("feature", ratio.alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _lookup_feature_indices(
    texts: pa.Array, features: np.ndarray, settings: ToxicitySettings
) -> pa.Array:
    """Return, for each text, the indices into ``features`` of the n-grams it contains."""
    feature_mask = np.zeros(_FEATURE_COUNT, bool)
    feature_mask[features] = True
    index_lists = []
    for row_slice in slices(texts):
        rows, matched_features = extract_character_ngrams(
            texts[row_slice], settings, feature_mask
        )
        sizes = np.bincount(rows, minlength=row_slice.stop - row_slice.start)
        index_lists.append(
            to_list_array(np.searchsorted(features, matched_features), sizes)
        )
    return pa.concat_arrays(index_lists)


def _fit_weights(
    examples: DataFrame,
    features: np.ndarray,
    ratios: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _lookup_feature_indices(texts, features, settings)

    feature_indices = arrow_udf(encode_texts, "array<bigint>")("text").cast(
        "array<string>"
    )
    encoded_examples = materialize(
        examples.select("label", feature_indices.alias("places")), "example-ngrams"
    )
    vocabulary = [str(index) for index in range(len(features))]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "places", "indicators"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(ratios), inputCol="indicators", outputCol="features"
    )
    # Standardising would undo the ratio scaling, which sets each feature's effective penalty.
    regression = LogisticRegression(
        regParam=settings.penalty,
        standardization=False,
        tol=1e-4,
        maxIter=settings.max_iterations,
    )
    model = regression.fit(scaler.transform(vectorizer.transform(encoded_examples)))
    if model.summary.totalIterations >= settings.max_iterations:
        log.warning(
            "The toxicity fit had not converged after %d steps", settings.max_iterations
        )
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: sorted n-gram hashes, each with its log-count ratio and coefficient."""

    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    bias: float
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityClassifier:
        """Train on the ``text`` of a bounded sample of documents, joined to labels on ``doc_id``.

        Labels other than 0 and 1, null ids and labels without a document are ignored. Duplicate
        rows and texts count once and take their majority ``label``, with ties resolved to 1. If no
        n-gram is discriminative, every text scores the smoothed fraction of toxic examples, which
        is 0.5 for empty tables.
        """
        examples = _sample_training_examples(documents, labels, settings)
        class_counts = dict(examples.groupBy("label").count().collect())
        num_clean = class_counts.get(0, 0)
        num_toxic = class_counts.get(1, 0)
        features, ratios = _select_discriminative_ngrams(
            examples, num_clean, num_toxic, settings
        )
        coefficients = np.zeros(0)
        bias = math.log((num_toxic + 1) / (num_clean + 1))
        if len(features):
            coefficients, bias = _fit_weights(examples, features, ratios, settings)
        return cls(features, ratios, coefficients, bias, settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file, so that later batches are scored on the same scale."""
        arrays = {name: getattr(self, name).tolist() for name in _MODEL_ARRAYS}
        model = {**arrays, "bias": self.bias, "settings": asdict(self.settings)}
        with files.replacing(spark, path) as target:
            files.write_json(spark, target, model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityClassifier:
        """Load a model written by ``save``. It reproduces the original scores exactly."""
        model = files.read_json(spark, path)
        if model is None:
            raise FileNotFoundError(f"There is no complete toxicity model at {path}")
        features, ratios, coefficients = (
            np.array(model[name]) for name in _MODEL_ARRAYS
        )
        settings = ToxicitySettings(**model["settings"])
        return cls(
            features.astype(np.int64), ratios, coefficients, model["bias"], settings
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Long texts are not truncated.

        Null and empty texts have no n-grams, so their score depends only on the bias.
        """
        features = self.features
        weights = self.ratios * self.coefficients
        settings = self.settings

        def sum_weights(texts: pa.Array) -> pa.Array:
            index_lists = _lookup_feature_indices(texts, features, settings)
            rows = index_lists.value_parent_indices().to_numpy()
            feature_indices = index_lists.flatten().to_numpy()
            return pa.array(
                np.bincount(rows, weights[feature_indices], len(texts)), pa.float64()
            )

        # Marked nondeterministic so the optimiser does not rerun the UDF for each use of the score.
        margin = arrow_udf(sum_weights, "double").asNondeterministic()(_pad_text(text))
        return 1 / (1 + exp(-(margin + self.bias)))

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores below the threshold, preserving all columns."""
        return documents.filter(self.score(documents["text"]) < threshold)
