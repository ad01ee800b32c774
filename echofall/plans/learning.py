"""Machine learning jobs. Supervised jobs save their model and record metrics in ``_run.json``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from echofall.columns import POINT_KEY
from echofall.models import clutter, nowcast, regimes
from echofall.operators.motion import GRID_KEY
from echofall.plans.inputs import Archive
from echofall.sinks.parquet import write_run_metadata
from echofall.sources.selection import TableSource
from echofall.storage.scratch import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def clutter_classifier(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Train a clutter classifier on analyst labels and score every rainfall point.

    If the training set lacks either class, training is skipped and every score is 0.5.
    """
    archive = Archive(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/clutter_classifier"
    features = clutter.build_point_features(
        archive.gates, archive.sweeps, archive.settings
    )
    labelled = clutter.add_labels(features, archive.table("echo_labels"))
    points = materialize(labelled, "echo-features")

    is_trained = clutter.train(points, f"{folder}/model")
    if is_trained:
        scored = clutter.score(points, f"{folder}/model")
    else:
        scored = points.withColumn("clutter_score", lit(0.5))
    auc = clutter.compute_test_auc(scored)
    log.info("Clutter classifier: area under the ROC curve on test points is %s", auc)
    write_run_metadata(
        spark, folder, trained=is_trained, features=clutter.FEATURES, test_auc=auc
    )
    return scored.select(*POINT_KEY, "label", "is_test", "clutter_score")


def learned_nowcast(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Train a model of each cell's probability of at least moderate rain twenty minutes ahead.

    Falls back to a persistence forecast if the training set lacks either class.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/nowcast"
    grid = materialize(Archive(spark, data_dir).in_bounded_tasks().grid(), "grid")
    samples = nowcast.split_by_time(
        materialize(nowcast.forecast_cases(grid), "nowcast-cases", spark)
    )

    is_trained = nowcast.train(samples, f"{folder}/model")
    if is_trained:
        scored = nowcast.score(samples, f"{folder}/model")
    else:
        scored = samples.withColumn("probability", col("wet_now").cast("double"))
    metrics = nowcast.compute_test_mse(scored)
    log.info("Nowcast: %s", metrics)
    write_run_metadata(
        spark, folder, trained=is_trained, features=nowcast.FEATURES, **metrics
    )
    return scored.select(*GRID_KEY, "wet_now", "wet_later", "is_test", "probability")


def rain_regimes(
    spark: SparkSession, data_dir: TableSource, count: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster volumes into rain regimes, from drizzle to storms, by intensity class shares."""
    archive = Archive(spark, data_dir)
    class_shares = regimes.compute_class_shares(
        archive.gates, archive.chosen, archive.settings
    )
    return regimes.cluster_into_regimes(class_shares, count, seed)
