"""Tests for the corpus jobs on the sample tables, against reference SQL or held-out labels."""

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
import xxhash

from echofall.llm import queries
from echofall.llm.tables import SCHEMAS
from echofall.sql_statements import build_statement
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows
from tests.llm.conftest import make_reference_encoder


@pytest.fixture
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(sample_dir, f"{table}.parquet"))
            ).create_view(table)
        yield connection


@pytest.fixture
def ask(spark, sample_dir, database):
    """Return a helper that runs a job, checks it covers all documents and queries ``result``."""

    def run_and_query(job, query):
        database.register("result", job(spark, sample_dir).toArrow())
        ids_sql = "SELECT doc_id FROM {} ORDER BY 1"
        actual, expected = (
            database.sql(ids_sql.format(t)).fetchall() for t in ("result", "documents")
        )
        assert actual == expected
        return database.sql(query).fetchall()[0]

    return run_and_query


@pytest.mark.parametrize("job", [queries.exact_copies, queries.nearest_vectors])
def test_job_matches_reference_sql(spark, sample_dir, database, job):
    assert_same_rows(
        job(spark, sample_dir),
        database.sql(build_statement(job.__name__)).to_arrow_table(),
    )


def test_language_id_accuracy_on_held_out_documents(ask):
    held_out_count, accuracy = ask(
        queries.document_languages,
        """SELECT count(*), avg((lang_pred = lang)::INT)
        FROM result JOIN documents USING (doc_id) WHERE held_out""",
    )
    assert 200 < held_out_count < 300
    assert accuracy > 0.97


def test_quality_classifier_on_held_out_documents(ask):
    recall, false_positive_rate = ask(
        queries.quality_scores,
        """SELECT avg(predicted) FILTER (quality = 1), avg(predicted) FILTER (quality = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out""",
    )
    assert recall > 0.95
    assert false_positive_rate < 0.2


def test_low_quality_documents_have_higher_cross_entropy_scores(ask):
    (pairwise_accuracy,) = ask(
        queries.cross_entropy_scores,
        """WITH scored AS (FROM result JOIN labels USING (doc_id))
        SELECT avg((good.score < junk.score)::INT)
        FROM scored AS good JOIN scored AS junk ON good.quality > junk.quality""",
    )
    assert pairwise_accuracy > 0.8


def test_toxicity_classifier_on_held_out_documents(ask):
    recall, false_positive_rate, predictions_match_scores = ask(
        queries.toxicity_scores,
        """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0),
            bool_and(score BETWEEN 0 AND 1 AND predicted = (score >= 0.5)::INT)
        FROM result JOIN labels USING (doc_id) WHERE held_out""",
    )
    assert recall > 0.6
    assert false_positive_rate < 0.05
    assert predictions_match_scores


def load_texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_dir, "documents")
    }


def test_token_digests_match_tiktoken(spark, sample_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in load_texts(sample_dir).items():
        ids = encode(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    actual = queries.bpe_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_hex_fingerprints_match_reference_simhash(spark, sample_dir):
    def reference_simhash(text):
        words = text.encode().lower().split()
        shingles = [
            words[start : start + 3]
            for start in range(max(len(words) - 2, bool(words)))
        ]
        digests = b"".join(
            xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in shingles
        )
        bit_counts = (
            np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0)
        )
        return np.packbits(2 * bit_counts > len(shingles)).tobytes().hex()

    actual_df = queries.simhash_groups(spark, sample_dir).select(
        "doc_id", "fingerprint"
    )
    expected = {
        doc_id: reference_simhash(text)
        for doc_id, text in load_texts(sample_dir).items()
    }
    assert dict(actual_df.collect()) == expected
