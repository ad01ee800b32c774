"""Jobs that verify and adjust radar rainfall against rain gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.operators import gauge_adjustment, gauges
from echofall.plans.inputs import Archive
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_table
from echofall.sources.selection import TableSource
from echofall.storage.scratch import resolve_output_dir


def _load_readings(archive: Archive) -> DataFrame:
    return gauges.get_latest_valid_readings(
        archive.table("gauge_readings"), archive.table("gauges")
    )


def _build_gauge_radar_pairs(archive: Archive) -> DataFrame:
    nearest_gates = gauges.find_nearest_gates(
        archive.gates,
        archive.chosen,
        archive.settings,
        archive.table("gauges"),
        own_site_only=True,
    )
    return gauges.pair_with_radar(_load_readings(archive), nearest_gates)


def point_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Extract radar rainfall at each gauge location from the nearest gate in each volume."""
    archive = Archive(spark, data_dir)
    nearest_gates = gauges.find_nearest_gates(
        archive.gates, archive.chosen, settings, archive.table("gauges")
    )
    return nearest_gates.drop("above_band")


def radar_gauge_pairs(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Pair each current gauge reading with its radar's estimate for the same ten-minute period."""
    return _build_gauge_radar_pairs(Archive(spark, data_dir, settings)).drop(
        "above_band"
    )


def gauge_verification(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Compute bias, error, correlation and detection scores for each radar against its gauges."""
    return gauge_adjustment.compute_verification_scores(
        _build_gauge_radar_pairs(Archive(spark, data_dir, settings))
    )


def gauge_health(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Flag gauges that are stuck at zero or report outlier spikes, using radar as the reference."""
    return gauge_adjustment.classify_gauge_health(
        _build_gauge_radar_pairs(Archive(spark, data_dir, settings))
    )


def bias_adjusted_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Scale each volume's rainfall by its radar's gauge bias factor over the preceding hour."""
    archive = Archive(spark, data_dir, settings)
    bias_factors = gauge_adjustment.compute_bias_factors(
        archive.chosen, _build_gauge_radar_pairs(archive)
    )
    return gauge_adjustment.adjust_for_bias(archive.gates, bias_factors, settings)


def gauge_corrected_map(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Correct the mosaic by interpolating gauge-radar residuals to nearby cells."""
    archive = Archive(spark, data_dir, settings)
    return gauge_adjustment.blend_with_gauges(
        archive.mosaic(), _load_readings(archive), archive.table("gauges")
    )


def fit_zr_relation(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Fit each radar's Z-R coefficients to its gauge readings and write them to a table."""
    relations = gauge_adjustment.fit_zr_relations(
        _build_gauge_radar_pairs(Archive(spark, data_dir))
    )
    return write_table(
        relations, f"{resolve_output_dir(spark, output_dir)}/zr_relations.parquet"
    )


def fitted_relation_rainfall(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute each point's rain rate with its radar's fitted Z-R relation, where plausible."""
    archive = Archive(spark, data_dir)
    return gauge_adjustment.apply_site_zr_relations(
        archive.points(),
        fit_zr_relation(spark, data_dir),
        fallback=archive.settings.relation,
    )
