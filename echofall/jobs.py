"""Job registry: ``JOBS`` run on a directory of input tables, ``FOLDER_JOBS`` on other files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from echofall.plans import (
    archive,
    consolidation,
    conversion,
    file_lists,
    gate_store,
    gauge_store,
    gauges,
    learning,
    maps,
    quality,
    rainfall,
    rainfall_runs,
    rainfall_store,
    raw_files,
    rays,
    retention,
    statistics,
    storms,
    vertical,
)
from echofall.streaming import (
    alerts,
    feed_health,
    gauge_check,
    ingest,
    picture,
    volumes,
    windows,
)

_ALL_JOBS = (
    raw_files.volume_catalog,
    raw_files.scan_completeness,
    raw_files.volume_headers,
    raw_files.blob_inventory,
    raw_files.decode_sweeps,
    raw_files.decode_rays,
    raw_files.volume_rejects,
    raw_files.sweep_numbering,
    conversion.convert_volumes,
    conversion.volumes_to_rainfall,
    conversion.netcdf_volume_export,
    rainfall.rainfall_table,
    rainfall.rainfall_products,
    rainfall.rainfall_csv_export,
    rainfall.category_summary_export,
    rainfall.rainfall_run_report,
    rainfall.records_json_export,
    rainfall.geojson_export,
    rainfall.summary_json_export,
    rainfall.requested_exports,
    rainfall.lowest_sweep,
    rainfall_runs.rainfall_full_run,
    rainfall_runs.selected_rainfall,
    gate_store.gate_table_upsert,
    rainfall_store.rainfall_reprocess,
    gauge_store.gauge_readings_merge,
    rays.ray_reflectivity,
    rays.gate_geolocation,
    rays.stack_sweeps,
    rays.attenuation_correction,
    archive.gate_archive_publish,
    consolidation.consolidated_archive,
    archive.archive_integrity,
    archive.sweep_quality,
    archive.gate_filter_audit,
    archive.height_model_gap,
    archive.scan_availability,
    archive.coarsen_sweeps,
    statistics.zr_relation_comparison,
    statistics.intensity_distribution,
    statistics.heaviest_points,
    statistics.rainfall_ranking,
    statistics.rain_statistics_rollup,
    statistics.rain_area_and_flux,
    statistics.diurnal_cycle,
    statistics.approx_rain_quantiles,
    statistics.approx_wet_cells,
    statistics.approx_heavy_rain_hotspots,
    statistics.plot_sample,
    maps.rain_grid,
    maps.network_mosaic,
    maps.hourly_accumulation,
    maps.daily_rain_map,
    maps.peak_rain_depths,
    maps.rain_events,
    maps.catchment_rainfall,
    maps.map_tile_pyramid,
    maps.rain_contours,
    maps.rain_map_images,
    vertical.column_products,
    vertical.constant_height_slice,
    vertical.vertical_profile,
    vertical.profile_corrected_rainfall,
    quality.convective_stratiform_rain,
    quality.clutter_map,
    quality.despeckled_rainfall,
    quality.interference_rays,
    quality.blocked_sectors,
    quality.radar_overlap_bias,
    quality.network_calibration,
    quality.gap_fill,
    quality.quality_controlled_map,
    gauges.point_rainfall,
    gauges.radar_gauge_pairs,
    gauges.gauge_verification,
    gauges.gauge_health,
    gauges.bias_adjusted_rainfall,
    gauges.gauge_corrected_map,
    gauges.fit_zr_relation,
    gauges.fitted_relation_rainfall,
    storms.storm_cells,
    storms.storm_tracks,
    storms.storm_motion,
    storms.advection_nowcast,
    storms.nowcast_skill,
    storms.doppler_wind,
    learning.clutter_classifier,
    learning.learned_nowcast,
    learning.rain_regimes,
    ingest.stream_volume_ingest,
    volumes.stream_volume_rainfall,
    volumes.stream_sweep_assembly,
    windows.stream_rain_windows,
    alerts.stream_heavy_rain_alerts,
    picture.stream_latest_picture,
    gauge_check.stream_gauge_check,
    feed_health.stream_feed_health,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
FOLDER_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        conversion.convert_folder,
        file_lists.deliver_file_list,
        rainfall.rainfall_from_netcdf,
        ingest.watch_folder,
        retention.thin_archive,
    )
}
