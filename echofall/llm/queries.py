"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from echofall.llm import bpe
from echofall.llm.chat import ChatFormat, ChatTemplate
from echofall.llm.chat_digests import compute_conversation_digests
from echofall.llm.cross_entropy import cross_entropy_difference
from echofall.llm.exact_dedup import mark_exact_duplicates
from echofall.llm.expressions import broadcast_if_small
from echofall.llm.fixity import audit_replicas
from echofall.llm.importance import ResamplingSettings, compute_importance_scores
from echofall.llm.language_id import LanguageIdentifier
from echofall.llm.mixing import MixPlan, MixSettings, plan_mix, assign_cyclic_weights
from echofall.llm.periodic_runs import RunSettings, periodic_runs, get_most_repeated_run
from echofall.llm.quality import QualityClassifier
from echofall.llm.simhash import SimHashSettings, group_near_duplicates
from echofall.llm.tables import read_corpus_table
from echofall.llm.top_k import quantize, top_k_search
from echofall.llm.toxicity import ToxicityClassifier

MIN_LANGUAGE_SCORE = 0.25
DEDUP_KEEP_POLICY = "largest"
NEAR_DEDUP_SETTINGS = SimHashSettings(shingle_words=3, max_distance=3)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget_factor=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
RESAMPLING_SETTINGS = ResamplingSettings(
    max_ngram=1, buckets=10_000, min_words=20, percent=10, seed=2024
)
PERIODIC_RUN_SETTINGS = RunSettings(min_length=24, min_repeats=3)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, 4)


def train_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the 25% holdout set."""
    return LanguageIdentifier.fit(documents.filter(~_is_language_holdout()))


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_SETTINGS
    )


def tokenize_with_digests(
    documents: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(rank_file)
    return bpe.encode(documents, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary.pieces), 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to verify the round trip is lossless."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return tokenize_with_digests(documents, rank_file).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest ID as the one to keep."""
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labeled high quality; lower is more similar."""
    labels = read_corpus_table(spark, data_dir, "labels")
    high_quality_ids = (
        labels.filter("quality = 1")
        .select("doc_id", lit(True).alias("is_good"))
        .distinct()
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    flagged_df = documents.join(broadcast_if_small(high_quality_ids), "doc_id", "left")
    return cross_entropy_difference(flagged_df, col("is_good"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DEDUP_SETTINGS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = train_language_identifier(documents).predict("text").alias("found")
    is_holdout = _is_language_holdout().alias("held_out")
    return documents.select("doc_id", is_holdout, prediction).select(
        "doc_id", "held_out", "found.*"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )


def fixity_report(copies: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Audit WARC replicas, returning one row per finding and one per copy with no findings."""
    audit = audit_replicas(copies, replicas)
    return audit.copies.join(audit.findings, ["replica", "file_name"], "left")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(read_corpus_table(spark, data_dir, "documents")).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    classifier = QualityClassifier.fit(
        documents, labels.withColumnRenamed("quality", "label")
    )
    scored_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def formatted_chat_digests(turns: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Format each conversation and digest the turns and training targets decoded from its tokens."""
    chat_format = ChatFormat(
        bpe.Vocabulary.load(rank_file), ChatTemplate(learn_end=False)
    )
    return compute_conversation_digests(chat_format.assemble(turns), chat_format)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts and draw a 10% weighted sample."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return compute_importance_scores(
        documents, read_corpus_table(spark, data_dir, "benchmark"), RESAMPLING_SETTINGS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    classifier = ToxicityClassifier.fit(
        documents, labels.withColumnRenamed("toxic", "label")
    )
    scored_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def compute_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of its runs and collapsed text."""
    runs_df = periodic_runs(documents, PERIODIC_RUN_SETTINGS).withColumn(
        "strongest", get_most_repeated_run("runs")
    )
    length = col("strongest.length")
    period = col("strongest.period")
    serialized_runs = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        floor(1000 * length / period).alias("exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
