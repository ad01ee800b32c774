"""Writers for Parquet, CSV, JSON, GeoJSON, NetCDF and raw volume files."""
