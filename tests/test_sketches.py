"""Tests that approximate results match the exact results within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, rand

from echofall.operators.sketches import compute_rate_quantiles, stratified_sample
from echofall.plans import statistics
from echofall.plans.inputs import Archive
from tests.comparison import assert_same_rows, run_named_query

STRATUM_KEY = ["site_id", "rainfall_intensity_category"]


@pytest.fixture
def points(data_dir) -> pd.DataFrame:
    return run_named_query("rain_points", data_dir).to_pandas()


def assert_rank_error_within_tolerance(quantiles, wet_points):
    assert len(quantiles) == 4 * (wet_points["site_id"].nunique() + 1)
    for site, permille, count, rate in quantiles:
        rates = np.sort(
            wet_points["rate"]
            if site is None
            else wet_points["rate"][wet_points["site_id"] == site]
        )
        min_rank = (permille - 1) * count / 1000
        max_rank = (permille + 1) * count / 1000
        rank_bounds = math.floor(min_rank), math.ceil(max_rank) + 1
        low, high = rates[np.clip(rank_bounds, 1, count) - 1]
        assert count == len(rates)
        assert low * (1 - 1e-12) <= rate <= high * (1 + 1e-12)


def test_quantiles(spark, data_dir, points):
    quantiles = statistics.approx_rain_quantiles(spark, data_dir).collect()
    assert_rank_error_within_tolerance(quantiles, points[points["rate"] >= 0.1])


def test_quantiles_merge_across_partitions(spark):
    rates = spark.range(0, 400_000, numPartitions=40).select(
        (col("id") % 3 == 0).cast("string").alias("site_id"),
        exp(5 * rand(1)).alias("rainfall_rate_mm_hr"),
    )
    wet_points = rates.toDF("site_id", "rate").toArrow().to_pandas()
    assert_rank_error_within_tolerance(
        compute_rate_quantiles(rates).collect(), wet_points
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_wet_cells(spark, data_dir, points, tmp_path, with_conf, broadcast_limit):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    wet_points = points[points["rate"] >= 0.1]
    cell_y = np.floor(64 * wet_points["latitude"])
    cell_x = np.floor(64 * wet_points["longitude"])
    cells = pd.Series(zip(cell_y, cell_x), wet_points.index)
    days = wet_points["volume_time"].dt.date
    cells_by_period = {("all", None): cells}
    cells_by_period.update({("day", day): group for day, group in cells.groupby(days)})
    months = days.map(lambda day: day.replace(day=1))
    cells_by_period.update(
        {("month", month): group for month, group in cells.groupby(months)}
    )

    for row in statistics.approx_wet_cells(spark, data_dir, str(tmp_path)).collect():
        group = cells_by_period.pop((row.level, row.period_start))
        assert row.points == len(group)
        assert row.wet_cells == pytest.approx(group.nunique(), rel=0.05, abs=2)
    assert not cells_by_period
    assert (
        spark.read.parquet(f"{tmp_path}/wet_cell_sketches.parquet").count()
        == days.nunique()
    )


def test_sample_is_representative_of_each_stratum(spark, data_dir, points):
    sample = statistics.plot_sample(spark, data_dir).toArrow().to_pandas()
    join_key = [
        "site_id",
        "volume_time",
        "ray_idx",
        "gate_idx",
        "latitude",
        "reflectivity_dbz",
    ]
    assert len(sample.drop_duplicates(join_key).merge(points, on=join_key)) == len(
        sample
    )

    sample_by_stratum = sample.groupby(STRATUM_KEY)
    for name, stratum in points.groupby(STRATUM_KEY):
        stratum_sample = sample_by_stratum.get_group(name)
        assert len(stratum_sample) == min(len(stratum), 200)
        assert stratum_sample["weight"].sum() == pytest.approx(len(stratum))
        for column in ("reflectivity_dbz", "ray_idx", "volume_time"):
            population, sampled = (
                df[column].to_numpy().astype(float) for df in (stratum, stratum_sample)
            )
            assert sampled.mean() == pytest.approx(
                population.mean(),
                rel=1e-12,
                abs=5 * population.std() / math.sqrt(len(stratum_sample)),
            )


def test_sample_does_not_depend_on_row_order(spark, awkward_dir):
    df = Archive(spark, awkward_dir).points()
    shuffled_df = df.repartition(5).sortWithinPartitions(rand(1))
    assert_same_rows(
        stratified_sample(shuffled_df, 7, seed=1), stratified_sample(df, 7, seed=1)
    )
