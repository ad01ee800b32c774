"""Shared helpers for binary classifiers: feature assembly, fitting and saving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, bool_or, col

from echofall.storage import files


def add_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML models."""
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    return df.withColumn("features", array_to_vector(feature_array))


def has_both_classes(df: DataFrame, label_col: str) -> bool:
    """Return whether a boolean label column contains both true and false values."""
    return bool(df.agg(bool_or(label_col) & ~bool_and(label_col)).first()[0])


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
) -> bool:
    """Fit and save a classifier. Return False without saving if either class has no examples."""
    if not has_both_classes(examples, label_col):
        return False
    train_df = add_feature_vector(examples, feature_cols).select(
        "features", col(label_col).cast("double").alias("label")
    )
    with files.replacing(examples.sparkSession, path) as target_path:
        estimator.fit(train_df).save(target_path)
    return True
