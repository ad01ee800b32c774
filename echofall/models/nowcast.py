"""Predict the probability of at least moderate rain in a grid cell twenty minutes ahead."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, log1p, when

from echofall.columns import VOLUME_KEY
from echofall.functions.reflectivity import MODERATE_RATE
from echofall.models.training import fit_and_save, add_feature_vector
from echofall.operators.motion import GRID_KEY, shift_rates_in_time
from echofall.operators.ordering import assign_global_row_numbers

LEAD_MINUTES = 20

# The earliest 70% of scan times form the training set; the rest form the test set.
TRAINING_TENTHS = 7

FEATURES = (
    "wet_now",
    "level",
    "peak_level",
    "nearby_level",
    "nearby_peak_level",
    "nearby_wet_share",
)


def _log_rate(rate: Column | str) -> Column:
    """Log-transform a rain rate, since rates span four orders of magnitude."""
    return log1p(rate)


def build_cell_features(grid: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per grid key from each cell and its neighbours in the same volume."""
    offsets = lit([-1, 0, 1])
    is_centre_cell = (col("dy") == 0) & (col("dx") == 0)
    is_wet = col("mean_rate") >= MODERATE_RATE
    return (
        grid.repartition(*VOLUME_KEY)
        .withColumns(
            {"level": _log_rate("mean_rate"), "peak_level": _log_rate("max_rate")}
        )
        .withColumn("dy", explode(offsets))
        .withColumn("dx", explode(offsets))
        .withColumns(
            {f"cell_{axis}": col(f"cell_{axis}") + col(f"d{axis}") for axis in "yx"}
        )
        .groupBy(*GRID_KEY)
        .agg(
            F.max(when(is_centre_cell, is_wet)).alias("wet_now"),
            F.max(when(is_centre_cell, col("level"))).alias("level"),
            F.max(when(is_centre_cell, col("peak_level"))).alias("peak_level"),
            avg("level").alias("nearby_level"),
            F.max("level").alias("nearby_peak_level"),
            avg(is_wet.cast("int")).alias("nearby_wet_share"),
        )
        .filter(col("wet_now").isNotNull())
    )


def forecast_cases(grid: DataFrame) -> DataFrame:
    """Return features and the ``wet_later`` label for cells observed again twenty minutes later."""
    future_rates = shift_rates_in_time(grid, LEAD_MINUTES, "later_rate")
    return (
        build_cell_features(grid)
        .join(future_rates, GRID_KEY)
        .select(
            *GRID_KEY,
            *FEATURES,
            (col("later_rate") >= MODERATE_RATE).alias("wet_later"),
        )
    )


def split_by_time(examples: DataFrame) -> DataFrame:
    """Flag the latest scan times as ``is_test``, so future data cannot leak into training."""
    scan_times, num_times = assign_global_row_numbers(
        examples.select("volume_time").distinct(), ["volume_time"], "number"
    )
    test_times = scan_times.filter(10 * col("number") > TRAINING_TENTHS * num_times)
    first_test_time = test_times.agg(F.min("volume_time").cast("string")).first()[0]
    is_test = col("volume_time") >= lit(first_test_time).cast("timestamp_ntz")
    return examples.withColumn("is_test", is_test)


def train(examples: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression on the training set, if it contains both classes.

    With so few features, Newton's method needs the fewest passes over the data.
    """
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.001, tol=0.01)
    train_df = examples.filter(~col("is_test"))
    return fit_and_save(estimator, train_df, FEATURES, "wet_later", model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add the rain ``probability`` predicted by the saved model."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    predictions = model.transform(add_feature_vector(features_df, FEATURES))
    return predictions.select(
        *features_df.columns, col("prediction").alias("probability")
    )


def compute_test_mse(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the test-set mean squared error of the model and of the persistence baseline."""
    label = col("wet_later").cast("double")

    def mse(prediction: Column) -> Column:
        return avg((prediction - label) * (prediction - label))

    metrics = predictions.filter("is_test").agg(
        count("*").alias("test_cases"),
        mse(col("probability")).alias("model_error"),
        mse(col("wet_now").cast("double")).alias("persistence_error"),
    )
    return metrics.first().asDict()
