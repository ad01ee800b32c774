"""Readers for the network's tables, folders of raw volume files and NetCDF volumes."""
