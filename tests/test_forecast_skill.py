"""Tests for forecast scores on synthetic cases with hand-computed expected values."""

import pytest

from echofall.operators.forecast_skill import score_forecasts


def test_methods_are_scored_on_the_same_cases(spark):
    cases = spark.sql(
        """SELECT 'a' AS site_id, * FROM VALUES (0d, 0d, 0d), (2.5d, 2.5d, 0d), (4d, 0d, 4d),
        (0d, 3d, 0d) AS rates(observed, still, moved)"""
    )
    rows = score_forecasts(cases, ["still", "moved"]).collect()
    scores = {(row["method"], row["threshold_class"]): tuple(row)[4:] for row in rows}
    assert len(scores) == 8
    assert scores["still", "Moderate"] == pytest.approx(
        (4, 1, 1, 1, 1 / 3, 7 / 3, 5 / 3**0.5)
    )
    assert scores["moved", "Light"] == pytest.approx(
        (4, 1, 1, 0, 0.5, 2.5 / 3, 2.5 / 3**0.5)
    )
    assert scores["moved", "Heavy"] == (4, 0, 0, 0, None, None, None)
