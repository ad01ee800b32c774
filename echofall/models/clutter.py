"""Classify non-weather echoes (clutter) with a model trained on analyst labels.

Rain is spatially smooth, transient and vertically extended. False echoes differ in at least one of
these respects: speckle and interference contrast with their neighbours, while ground clutter is
persistent and absent from higher sweeps.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    minute,
    when,
)

from echofall.columns import DBZ, GATE_KEY, POINT_KEY, SWEEP_KEY
from echofall.functions.numeric import finite_or_default
from echofall.models.training import fit_and_save, has_both_classes, add_feature_vector
from echofall.operators.echoes import (
    SITE_GATE_KEY,
    STRONG_DBZ,
    aggregate_neighbourhoods,
)
from echofall.operators.surface import (
    select_lowest_sweeps,
    filter_to_sweeps,
    rain_points,
    filter_reflectivity,
)
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

FEATURES = (
    DBZ,
    "neighbours",
    "above_adjacent_rays",
    "above_adjacent_gates",
    "above_aloft",
    "strong_frequency",
    "echo_frequency",
    "above_usual",
)

# Volumes at or after this minute of the hour are held out for testing.
FIRST_TEST_MINUTE = 40


def build_point_features(
    gates: DataFrame, sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Return each point's key and ``FEATURES``. Gates without an echo are treated as 0 dBZ."""
    lowest_sweeps = select_lowest_sweeps(sweeps)
    dbz = col(DBZ)
    echo_dbz = greatest(finite_or_default(DBZ), lit(0.0))
    same_ray = col("to_ray") == col("ray_idx")
    same_gate = col("to_gate") == col("gate_idx")

    neighbourhood_stats = aggregate_neighbourhoods(
        rain_points(gates, lowest_sweeps, settings),
        (count("*") - 1).alias("neighbours"),
        (F.sum(when(same_gate & ~same_ray, dbz).otherwise(0.0)) / 2).alias(
            "adjacent_rays"
        ),
        (F.sum(when(same_ray & ~same_gate, dbz).otherwise(0.0)) / 2).alias(
            "adjacent_gates"
        ),
    )
    gate_history = (
        filter_to_sweeps(gates, lowest_sweeps)
        .groupBy(*SITE_GATE_KEY)
        .agg(
            avg((echo_dbz >= STRONG_DBZ).cast("int")).alias("strong_frequency"),
            avg((echo_dbz > 0).cast("int")).alias("echo_frequency"),
            avg(echo_dbz).alias("usual"),
        )
    )
    higher_sweeps = filter_reflectivity(sweeps).join(lowest_sweeps, SWEEP_KEY, "anti")
    max_dbz_aloft = (
        filter_to_sweeps(gates.filter(dbz > 0), higher_sweeps)
        .groupBy(*POINT_KEY)
        .agg(F.max(echo_dbz).alias("aloft"))
    )
    contrast_columns = {
        f"above_{baseline}": dbz - coalesce(baseline, lit(0.0))
        for baseline in ("adjacent_rays", "adjacent_gates", "aloft", "usual")
    }
    return (
        neighbourhood_stats.join(max_dbz_aloft.hint("merge"), POINT_KEY, "left")
        .join(materialize(gate_history, "gate-history"), SITE_GATE_KEY)
        .withColumns(contrast_columns)
        .select(*GATE_KEY, *FEATURES)
    )


def add_labels(point_features: DataFrame, echo_labels: DataFrame) -> DataFrame:
    """Add each point's latest non-null analyst ``label`` and its ``is_test`` flag."""
    latest_labels = (
        echo_labels.filter(col("is_clutter").isNotNull())
        .groupBy(*GATE_KEY)
        .agg(max_by("is_clutter", "label_id").alias("label"))
    )
    return point_features.join(latest_labels, GATE_KEY, "left").withColumn(
        "is_test", minute("volume_time") >= FIRST_TEST_MINUTE
    )


def train(labelled_points: DataFrame, model_path: str) -> bool:
    """Fit and save the model on labelled points outside the test set, if both classes occur."""
    classifier = RandomForestClassifier(
        numTrees=16, maxDepth=6, minInstancesPerNode=3, seed=1
    )
    train_df = labelled_points.filter(col("label").isNotNull() & ~col("is_test"))
    return fit_and_save(classifier, train_df, FEATURES, "label", model_path)


def score(point_features: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``clutter_score``, from 0 for weather to 1 for clutter."""
    model = RandomForestClassificationModel.load(model_path)
    predictions = model.transform(add_feature_vector(point_features, FEATURES))
    clutter_probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        *point_features.columns, clutter_probability.alias("clutter_score")
    )


def compute_test_auc(scored_points: DataFrame) -> float | None:
    """Return the ROC AUC over labelled test points, or None unless both classes occur."""
    test_df = scored_points.filter(col("label").isNotNull() & col("is_test"))
    if not has_both_classes(test_df, "label"):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="clutter_score")
    return evaluator.evaluate(
        test_df.select("clutter_score", col("label").cast("double"))
    )
