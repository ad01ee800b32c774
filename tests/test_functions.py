"""Edge case tests for column expressions."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from echofall import OPERATIONAL_RAIN, RainSettings
from echofall.functions.numeric import round_aggregate, round_half_even
from echofall.functions.reflectivity import (
    is_in_dbz_range,
    intensity_category,
    rain_rate,
)
from echofall.functions.times import floor_time
from echofall.operators.surface import estimate_rainfall
from tests.builders import INF, NAN, make_df, make_gate, sweep

VALUE = "value"


def evaluate(spark, expression, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"{VALUE} {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("relation", "rates"),
    [
        ("tropical", [1.0908638, 328.3537352]),
        ("marshall_palmer", [1.3902927, 205.0483376]),
        ("convective", [0.7685409, 262.1281558]),
        ("stratiform", [1.3144831, 243.6289243]),
        ("unheard of", [1.3902927, 205.0483376]),
    ],
)
def test_rain_rates(spark, relation, rates):
    actual = evaluate(spark, rain_rate(VALUE, relation), [25.3, 60.0])
    assert actual == pytest.approx(rates, abs=1e-7)


def test_rain_rate_is_zero_unless_dbz_is_finite_and_positive(spark):
    assert (
        evaluate(spark, rain_rate(VALUE), [0.0, -5.0, None, NAN, INF, -INF])
        == [0.0] * 6
    )


def test_rain_rate_increases_with_reflectivity(spark):
    rates = evaluate(spark, rain_rate(VALUE), [step / 100 for step in range(6001)])
    assert (np.diff(rates) > 0).all()


def test_intensity_category_lower_bounds_are_inclusive(spark):
    categories = evaluate(
        spark, intensity_category(VALUE), [0.0999, 0.1, 2.5, 10.0, 49.99, 50.0]
    )
    assert categories == [
        "No Rain",
        "Light",
        "Moderate",
        "Heavy",
        "Heavy",
        "Very Heavy",
    ]


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (OPERATIONAL_RAIN, [0.0, 60.0]),
        (RainSettings(-INF, INF), [-0.5, 0.0, 60.0, 60.5]),
        (RainSettings(60, 0), []),
        (RainSettings(0, NAN), []),
    ],
)
def test_dbz_range_is_inclusive_and_excludes_non_finite_values(spark, settings, kept):
    values = [-INF, -0.5, 0.0, 60.0, 60.5, INF, NAN, None]
    mask = evaluate(spark, is_in_dbz_range(VALUE, settings), values)
    assert [value for value, in_range in zip(values, mask) if in_range] == kept


def test_round_half_even_matches_numpy(spark):
    values = [
        0.0625,
        0.1875,
        -0.0625,
        *np.random.default_rng(1).uniform(-400, 400, 2000).round(4),
    ]
    rounded = evaluate(spark, round_half_even(VALUE, 3), list(map(float, values)))
    assert rounded == np.round(values, 3).tolist()


def test_round_aggregate_ignores_floating_point_noise_at_ties(spark):
    values = [5.6385 - 1e-14, 5.6385 + 1e-14, 5.6385 + 1e-8]
    assert evaluate(spark, round_aggregate(col(VALUE), 3), values) == [
        5.638,
        5.638,
        5.639,
    ]


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59, 5), datetime(2023, 3, 12, 2, 20)]
    assert evaluate(spark, floor_time(VALUE, 10), times, "timestamp_ntz") == [
        datetime(1969, 12, 31, 23, 50),
        datetime(2023, 3, 12, 2, 20),
    ]


def test_all_null_lowest_sweep_does_not_fall_back_to_higher_sweep(spark):
    sweeps = make_df(spark, "sweeps", [sweep(elevation=1.5), sweep(sweep_number=1)])
    gates = make_df(
        spark, "gates", [make_gate(0, 0, 30.0), make_gate(0, 0, None, sweep_number=1)]
    )
    assert estimate_rainfall(gates, sweeps).count() == 0
