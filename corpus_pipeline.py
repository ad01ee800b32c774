"""Training corpus pipeline: language identification, deduplication, source mixing and tokenization.

Every stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last return complete input rows.

In every stage, empty input produces empty output and texts are never truncated. Extra columns may
have any name: they pass through unchanged until the last stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.llm import queries
from echofall.llm.exact_dedup import drop_exact_duplicates
from echofall.llm.simhash import drop_near_duplicates
from echofall.llm.tables import read_corpus_table
from echofall.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language cannot be identified.

    The identifier is trained on the documents' own labels, but unlabelled documents can still pass.
    Texts that are null, contain no letters or match no trained language are dropped. If no document
    is labelled, all rows are dropped.
    """
    return queries.train_language_identifier(docs).keep_identified(
        docs, queries.MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id.

    Null texts are treated as empty, identical rows count as duplicates, and null ids rank last.
    """
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates.

    Texts without words form a single cluster, identical rows count as duplicates, and null ids
    rank last.
    """
    return drop_near_duplicates(docs, queries.NEAR_DEDUP_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each row zero, one or two times.

    Null is treated as a separate source, and rows with the same source and id are sampled together.
    """
    return queries.plan_training_mix(docs).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
