"""Verification of rain forecasts against radar observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from echofall.functions.reflectivity import INTENSITY_CLASSES, WET_RATE


def score_forecasts(cases: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute hits, misses, false alarms and errors per site, method and intensity class.

    ``cases`` has ``site_id``, the ``observed`` rate and one forecast rate column per method. A rate
    is wet at or above the class threshold. ``csi`` is the critical success index,
    hits / (hits + misses + false alarms). ``mae`` and ``rmse`` cover the cases in which the
    observation or any forecast is wet, so all methods are scored on the same cases and dry weather
    does not understate their errors. A score is null if it has no qualifying cases.
    """
    thresholds = [
        struct(lit(name).alias("threshold_class"), lit(rate).alias("threshold"))
        for name, rate in INTENSITY_CLASSES.items()
        if rate >= WET_RATE
    ]
    forecasts = [
        struct(lit(name).alias("method"), col(name).alias("forecast"))
        for name in methods
    ]
    forecast = col("forecast")
    observed = col("observed")
    threshold = col("threshold")
    forecast_wet = forecast >= threshold
    observed_wet = observed >= threshold
    error = when(greatest(observed, *methods) >= threshold, forecast - observed)
    return (
        cases.select("*", inline(array(*forecasts)))
        .select("*", inline(array(*thresholds)))
        .groupBy("site_id", "method", "threshold_class", "threshold")
        .agg(
            count("*").alias("cases"),
            count_if(forecast_wet & observed_wet).alias("hits"),
            count_if(~forecast_wet & observed_wet).alias("misses"),
            count_if(forecast_wet & ~observed_wet).alias("false_alarms"),
            try_divide(
                count_if(forecast_wet & observed_wet),
                count_if(forecast_wet | observed_wet),
            ).alias("csi"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
