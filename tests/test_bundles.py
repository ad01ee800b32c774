"""Test row bundling and its use in partitioning the rainfall table by sweep."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from echofall.columns import SWEEP_KEY
from echofall.operators import bundles
from echofall.operators.surface import estimate_rainfall
from echofall.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_bundle_round_trip_preserves_unsorted_duplicate_and_null_rows(
    spark, with_conf, monkeypatch
):
    with_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(bundles, "_ROWS_AT_A_TIME", 50)
    df = spark.range(0, 120, 1, 1).selectExpr(
        "nullif(id % 3, 0) AS key",
        "nullif(id % 4, 1) AS count",
        "double(id % 5) AS size",
    )
    packed = bundles.bundle_rows(df, ["key"], ["count", "size"])
    assert packed.count() == 9
    unpacked = bundles.explode_bundles(packed, ["count", "size"])
    assert Counter(unpacked.collect()) == Counter(df.collect())


def test_rainfall_by_sweep_preserves_rows_and_colocates_each_sweep(
    spark, awkward_dir, plan_of
):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("gates", "sweeps", "radar_sites")
    ]
    by_sweep = estimate_rainfall(*tables, by_sweep=True)
    assert plan_of(by_sweep).partition("gates.parquet")[0].count("Exchange") == 1
    assert_same_rows(by_sweep, estimate_rainfall(*tables))

    from_repartitioned = estimate_rainfall(
        tables[0].repartition(5), *tables[1:], by_sweep=True
    )
    sweep_partitions = from_repartitioned.select(
        *SWEEP_KEY, spark_partition_id()
    ).distinct()
    assert (
        sweep_partitions.count() == by_sweep.select(*SWEEP_KEY).distinct().count() > 1
    )
