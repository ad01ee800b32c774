"""Helpers for handling null, NaN and infinite values, and for rounding exported values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, rint, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the
    Parquet scan.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_default(
    value: Column | str, fallback: Column | float | None = None
) -> Column:
    """Return the value if it is finite, otherwise ``fallback``."""
    return when(is_finite(value), as_column(value)).otherwise(fallback)


def floor_int(value: Column) -> Column:
    """Round down to a 32-bit integer, returning null on overflow."""
    return floor(value).try_cast("int")


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even, like numpy and pandas, without ``bround``'s per-value decimal object."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def round_aggregate(value: Column, decimals: int) -> Column:
    """Round like ``round_half_even``, after removing floating-point error from summation order.

    Otherwise a mean that falls exactly on a rounding tie could round differently between runs.
    """
    return rint(rint(value * 1e9) / 10.0 ** (9 - decimals)) / 10.0**decimals
