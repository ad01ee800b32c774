"""Second pipeline stage: build the rainfall table, exports and report from gridded sweeps."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, format_string, lit

from echofall.columns import CATEGORY, DBZ, RATE, REFLECTIVITY_MOMENT, SWEEP_KEY
from echofall.operators import export_requests
from echofall.operators.statistics import rank_classes, build_volume_report
from echofall.operators.surface import estimate_rainfall, with_altitude
from echofall.plans.inputs import Archive
from echofall.settings import (
    DEFAULT_FORMAT,
    DEFAULT_SITE,
    JSON_FORMATS,
    OPERATIONAL_RAIN,
    RainSettings,
    SiteSettings,
)
from echofall.sinks import documents, json_lines
from echofall.sinks.csv_files import write_rainfall_csv, write_summary_csv
from echofall.sinks.named_files import site_relative_path
from echofall.sinks.parquet import write_by_date, write_run_metadata, write_table
from echofall.sinks.totals import Totals
from echofall.sources.netcdf import read_netcdf_volumes
from echofall.sources.selection import TableSource, as_selection
from echofall.storage.scratch import materialize, resolve_output_dir

log = logging.getLogger(__name__)

SWEEP_SELECTION_RULE = "lowest_elevation"


class RainfallProducts(NamedTuple):
    """Outputs of the rainfall job, each read back from the written files."""

    csv: DataFrame
    summary: DataFrame
    distribution: DataFrame
    report: DataFrame


def settings_columns(settings: RainSettings) -> dict[str, Column]:
    """Return the reflectivity band and Z-R relation as literal columns for output provenance."""
    return {
        "zr_relation": lit(settings.relation),
        "min_reflectivity": lit(float(settings.min_reflectivity)),
        "max_reflectivity": lit(float(settings.max_reflectivity)),
    }


def lowest_sweep(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Select each volume's lowest-elevation reflectivity sweep."""
    return Archive(spark, data_dir).chosen.select(
        *SWEEP_KEY, "elevation_angle", "angle_assumed", "candidates"
    )


def _build_run_totals() -> Totals:
    min_max_columns = (DBZ, RATE, "altitude", "latitude", "longitude")
    return Totals(
        count("*").alias("points"),
        avg(RATE).alias(f"mean_{RATE}"),
        *(F.min(name).alias(f"min_{name}") for name in min_max_columns),
        *(F.max(name).alias(f"max_{name}") for name in min_max_columns),
    )


def _write_rainfall(archive: Archive, folder: str) -> DataFrame:
    path = f"{folder}/rainfall.parquet"
    totals = _build_run_totals()
    rainfall = write_by_date(
        archive.rainfall(), path, totals=totals, arranged=archive.is_published
    )
    sites = archive.at_site(archive.sweeps.select("site_id").distinct())
    selection = as_selection(archive.data_dir).conditions()
    if write_table(sites, f"{folder}/rainfall_sites.parquet").isEmpty():
        log.warning(
            "No volume matches the selection %s, so %s is empty", selection, path
        )
    metadata = {
        "sweep_selection": SWEEP_SELECTION_RULE,
        "fallback_site": asdict(DEFAULT_SITE),
        "totals": totals.values(),
    }
    write_run_metadata(
        archive.spark, path, selection=selection, **asdict(archive.settings), **metadata
    )
    return rainfall


def _write_report(archive: Archive, rainfall: DataFrame, folder: str) -> DataFrame:
    report = build_volume_report(archive.sweeps, archive.chosen, rainfall)
    with_settings = report.withColumns(settings_columns(archive.settings))
    return write_table(with_settings, f"{folder}/run_report.parquet").select(
        *report.columns
    )


def write_products(archive: Archive, folder: str) -> RainfallProducts:
    """Write the rainfall table in one scan of the gates, then derive the other outputs from it."""
    rainfall = _write_rainfall(archive, folder)
    class_counts = rainfall.groupBy(*SWEEP_KEY, CATEGORY).agg(
        count("*").alias("points")
    )
    return RainfallProducts(
        csv=write_rainfall_csv(rainfall, folder, archive.settings),
        summary=write_summary_csv(rainfall, folder, archive.settings),
        distribution=write_table(
            rank_classes(class_counts), f"{folder}/intensity_distribution.parquet"
        ),
        report=_write_report(archive, rainfall, folder),
    )


def rainfall_table(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Write the rain rate and intensity class for each valid gate in every volume's lowest sweep.

    Also writes ``rainfall_sites.parquet`` with the position, altitude and range used for each
    radar. The table's ``_run.json`` records the settings, point count and value ranges.
    """
    return _write_rainfall(
        Archive(spark, data_dir, settings), resolve_output_dir(spark, output_dir)
    )


def rainfall_products(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Write the rainfall table, its CSV, summary, distribution and report, reading the gates once.

    Returns the report.
    """
    archive = Archive(spark, data_dir, settings)
    folder = resolve_output_dir(spark, output_dir)
    return write_products(archive, folder).report


def rainfall_csv_export(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Export rainfall as CSV with rounded values, sorted by descending rain rate per volume."""
    rainfall = Archive(spark, data_dir, settings).rainfall()
    return write_rainfall_csv(rainfall, resolve_output_dir(spark, output_dir), settings)


def category_summary_export(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Write the rainfall export's summary CSV, with statistics by volume and intensity class."""
    rainfall = Archive(spark, data_dir, settings).rainfall()
    return write_summary_csv(rainfall, resolve_output_dir(spark, output_dir), settings)


def rainfall_from_netcdf(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RainSettings = OPERATIONAL_RAIN,
    fallback_site: SiteSettings = DEFAULT_SITE,
    csv_compression: str = "gzip",
) -> DataFrame:
    """Write the rainfall CSV and its summary from a folder of NetCDF volumes; return the summary.

    Unreadable files are listed in ``unreadable.parquet`` and do not fail the job. Files superseded
    by a newer file for the same volume are listed in ``superseded.parquet``. The rainfall CSV part
    files are compressed unless ``csv_compression`` is ``none``.
    """
    volumes = read_netcdf_volumes(spark, input_dir, REFLECTIVITY_MOMENT)
    gates, sweeps, sites, unreadable, superseded = volumes
    write_table(unreadable, f"{output_dir}/unreadable.parquet")
    write_table(superseded, f"{output_dir}/superseded.parquet")
    build_rainfall = partial(
        estimate_rainfall, gates, sweeps, sites, settings, fallback_site
    )
    rainfall_by_sweep = build_rainfall(by_sweep=True)
    write_rainfall_csv(
        rainfall_by_sweep, output_dir, settings, csv_compression, by_sweep=True
    )
    return write_summary_csv(build_rainfall(), output_dir, settings)


def rainfall_run_report(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Report the sweep, point count and value ranges for every volume, including dry volumes."""
    archive = Archive(spark, data_dir, settings)
    return _write_report(
        archive, archive.rainfall(), resolve_output_dir(spark, output_dir)
    )


def export_json(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
    format_type: str = DEFAULT_FORMAT,
    lines: bool = False,
) -> str:
    """Write a JSON document per non-empty volume (JSON Lines if ``lines``); return the folder."""
    format_type = documents.resolve_format(format_type)
    archive = Archive(spark, data_dir, settings)
    points = with_altitude(archive.at_site(archive.points()))
    folder = f"{resolve_output_dir(spark, output_dir)}/{format_type}"
    write = json_lines.write_lines if lines else documents.write_documents
    write(points.withColumns(settings_columns(settings)), folder, format_type)
    return folder


def records_json_export(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
    lines: bool = False,
) -> DataFrame:
    """Export each volume's points as a JSON document of records, for web applications.

    Set ``lines`` to write one record per line (JSON Lines), making large volumes easier to read.
    """
    folder = export_json(spark, data_dir, output_dir, settings, "records", lines)
    return (json_lines.read_record_lines if lines else documents.read_records)(
        spark, folder
    )


def geojson_export(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
    lines: bool = False,
) -> DataFrame:
    """Export each volume's points as a GeoJSON feature collection, for maps.

    Set ``lines`` to write one feature per line (JSON Lines), making large volumes easier to read.
    """
    folder = export_json(spark, data_dir, output_dir, settings, "geojson", lines)
    return (json_lines.read_feature_lines if lines else documents.read_features)(
        spark, folder
    )


def summary_json_export(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Export a JSON summary per volume: statistics, classes and the top ten points by rain rate."""
    folder = export_json(spark, data_dir, output_dir, settings, "summary")
    return documents.read_summaries(spark, folder)


def _request_file_name(ending: str) -> Column:
    return site_relative_path(format_string(f"request-%d{ending}", "request_id"))


_PER_REQUEST_LAYOUT = documents.DocumentLayout(
    key=["request_id", *export_requests.SHARD_KEY, "sweep_number"],
    file_name=_request_file_name,
    extra_metadata=["request_id"],
)


def requested_exports(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Process all export requests in one batch, each with its own band, Z-R relation and format.

    Writes one document per request that has points, and returns the outcome of every request. The
    archive is scanned once, regardless of the number of requests.
    """
    archive = Archive(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    requests = export_requests.effective_requests(archive.table("rain_requests"))
    requests = materialize(export_requests.assign_request_shards(requests), "requests")
    echoes = export_requests.select_requested_echoes(
        archive.gates, archive.chosen, archive.table("radar_sites"), requests
    )
    echoes = materialize(echoes, "requested-echoes")
    for format_type in JSON_FORMATS:
        requests_for_format = requests.filter(col("format_type") == format_type)
        points = export_requests.build_request_points(echoes, requests_for_format)
        path = f"{folder}/requests/{format_type}"
        documents.write_documents(points, path, format_type, _PER_REQUEST_LAYOUT)
    outcomes = export_requests.summarize_request_outcomes(
        requests, archive.sweeps, echoes
    )
    return write_table(outcomes, f"{folder}/request_outcomes.parquet")
