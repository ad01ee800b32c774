"""Test the toxicity classifier against a set-based n-gram reference. Texts and insults are synthetic."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from echofall.llm import toxicity
from echofall.llm.toxicity import (
    ToxicityClassifier,
    ToxicitySettings,
    extract_character_ngrams,
)
from tests.llm.rows import make_df, generate_text, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, label int"
SETTINGS = ToxicitySettings()
INSULTS = ["blorp", "quümfax", "zwick"]


def make_example_text(doc_id):
    insult = f" {INSULTS[doc_id % 3]} " if doc_id % 4 == 0 else " "
    return generate_text(doc_id, 5 + doc_id % 40) + insult + generate_text(-doc_id, 10)


DOCUMENTS = [(doc_id, make_example_text(doc_id)) for doc_id in range(240)]
LABEL_ROWS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]


def reference_ngrams(text):
    text = "".join(max(character, " ") for character in text.lower())
    return {
        text[start : start + n] for n in (3, 4, 5) for start in range(len(text) - n + 1)
    }


def reference_features(text):
    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 42

    return set(map(hash_ngram, reference_ngrams(text)))


def fit(spark, documents, labels, settings=SETTINGS):
    df = with_clashing_columns(make_df(spark, documents))
    return ToxicityClassifier.fit(df, make_df(spark, labels, LABEL_SCHEMA), settings)


def scores(spark, classifier, texts):
    df = with_clashing_columns(make_df(spark, list(enumerate(texts))))
    return [
        score
        for _, score in sorted(df.select("doc_id", classifier.score("text")).collect())
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    extra_docs = (
        [DOCUMENTS[0]] * 3
        + [(1000 + n, make_example_text(4)) for n in range(50)]
        + [(None, "zwick")]
    )
    extra_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        (4, 0),
        *((1000 + n, 1) for n in range(50)),
    ]
    return fit(spark, DOCUMENTS + extra_docs, LABEL_ROWS + extra_labels)


def test_ngrams_cross_window_boundaries_but_not_text_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_WINDOW_CHARACTERS", 7)
    texts = [
        "",
        "ab",
        "Grüße\nAUS 😀 Köln",
        "x",
        generate_text(0, 30),
        "aaaaaaaaaaaaaaaaaaaa",
        "abc",
    ]
    rows, features = extract_character_ngrams(pa.array(texts), SETTINGS)
    expected = [
        (row, f)
        for row, text in enumerate(texts)
        for f in sorted(reference_features(text))
    ]
    assert list(zip(rows, features)) == expected


def test_log_count_ratios_use_deduplicated_labelled_texts(classifier):
    counts = [Counter(), Counter()]
    for (_, text), (_, label) in zip(DOCUMENTS, LABEL_ROWS):
        counts[label].update(reference_features(f" {text} "))
    vocab_size = len(counts[0] | counts[1])

    def smoothed_prob(label, feature):
        return (counts[label][feature] + 1) / (counts[label].total() + vocab_size)

    expected = [
        math.log(smoothed_prob(1, feature) / smoothed_prob(0, feature))
        for feature in classifier.features
    ]
    np.testing.assert_allclose(classifier.ratios, expected)
    assert reference_features(" blorp ") <= set(classifier.features)


def max_abs_gradient(classifier):
    indicators = [
        np.isin(classifier.features, [*reference_features(f" {text} ")])
        for _, text in DOCUMENTS
    ]
    inputs = np.array(indicators) * classifier.ratios
    probabilities = 1 / (
        1 + np.exp(-inputs @ classifier.coefficients - classifier.bias)
    )
    errors = (probabilities - [label for _, label in LABEL_ROWS]) / len(LABEL_ROWS)
    gradient = inputs.T @ errors + SETTINGS.penalty * classifier.coefficients
    return np.abs([*gradient, errors.sum()]).max()


def test_weights_minimise_regularised_loss(classifier):
    assert max_abs_gradient(classifier) < 1e-3


def test_fit_converges_with_uninformative_ngrams(spark, caplog):
    all_ngrams_model = fit(
        spark, DOCUMENTS, LABEL_ROWS, replace(SETTINGS, min_evidence=0)
    )
    assert max_abs_gradient(all_ngrams_model) < 1e-3
    assert "not converged" not in caplog.text


def test_fit_logs_non_convergence_at_max_iterations(spark, caplog):
    settings = replace(SETTINGS, min_evidence=0, min_ratio=0, max_iterations=100)
    assert max_abs_gradient(fit(spark, DOCUMENTS, LABEL_ROWS, settings)) > 1e-3
    assert "not converged" in caplog.text


def test_save_and_load_preserves_scores(spark, classifier, tmp_path):
    path = f"{tmp_path}/model.json"
    texts = [None, "blorp", generate_text(7, 50)]
    with pytest.raises(FileNotFoundError):
        ToxicityClassifier.load(spark, path)
    for saved in (fit(spark, [], []), classifier):
        saved.save(spark, path)
        loaded = ToxicityClassifier.load(spark, path)
        assert scores(spark, loaded, texts) == scores(spark, saved, texts)


def test_scores_match_linear_model_on_full_text(spark, classifier):
    long_text = generate_text(8, 100_000)
    texts = [
        None,
        "",
        "a",
        "BLORP!",
        generate_text(7, 50),
        long_text,
        f"{long_text}\nzwick",
    ]
    weights = dict(
        zip(classifier.features, classifier.ratios * classifier.coefficients)
    )
    margins = [
        sum(weights.get(f, 0) for f in reference_features(f" {text or ''} "))
        for text in texts
    ]
    actual = scores(spark, classifier, texts)
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-np.array(margins) - classifier.bias))
    )
    assert [score >= 0.5 for score in actual] == [
        False,
        False,
        False,
        True,
        False,
        False,
        True,
    ]


def test_keep_clean_preserves_non_toxic_rows_and_all_columns(spark, classifier):
    unseen = [(doc_id, make_example_text(doc_id)) for doc_id in range(300, 320)] + [
        (None, None)
    ] * 2
    df = with_clashing_columns(make_df(spark, unseen))
    clean_df = classifier.keep_clean(df)
    assert clean_df.columns == df.columns
    expected_ids = [doc_id for doc_id, _ in unseen if doc_id is None or doc_id % 4]
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(expected_ids)


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = fit(spark, [], [])
    assert scores(spark, empty_model, [None, "blorp"]) == [0.5, 0.5]
    assert scores(spark, empty_model, []) == []


def test_capped_single_class_sample_predicts_smoothed_prior(spark):
    toxic_labels = [(doc_id, 1) for doc_id in range(240)]
    single_class_model = fit(
        spark, DOCUMENTS, toxic_labels, replace(SETTINGS, max_examples=8)
    )
    assert scores(spark, single_class_model, ["anything"]) == pytest.approx([0.9])
