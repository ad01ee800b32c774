"""Conversions from raw codes to reflectivity, rain rate and intensity class."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, log, struct, when

from echofall.functions.numeric import as_column
from echofall.settings import DEFAULT_RELATION, ZR_RELATIONS, RainSettings

# 8-bit codes are half-decibel steps with 0 dBZ at code 64; 16-bit codes are hundredths of a dBZ.
CODES_PER_DBZ = {8: 2.0, 16: 100.0}
ZERO_DBZ_8_BIT_CODE = 64.0

# Inclusive lower bound of each intensity class, as a rain rate in mm/h.
INTENSITY_CLASSES = {
    "No Rain": 0.0,
    "Light": 0.1,
    "Moderate": 2.5,
    "Heavy": 10.0,
    "Very Heavy": 50.0,
}
WET_RATE = INTENSITY_CLASSES["Light"]
MODERATE_RATE = INTENSITY_CLASSES["Moderate"]
HEAVY_RATE = INTENSITY_CLASSES["Heavy"]
VERY_HEAVY_RATE = INTENSITY_CLASSES["Very Heavy"]

_LOG_Z_PER_DBZ = math.log(10) / 10


def code_to_dbz(
    code: Column | str,
    code_bits: Column | str = "code_bits",
    zero_is_missing: Column | str = "zero_is_missing",
) -> Column:
    """Convert a raw code to reflectivity in dBZ; null and no-data codes map to null."""
    code = as_column(code)
    return (
        when(as_column(zero_is_missing) & (code == 0), None)
        .when(as_column(code_bits) == 16, code / CODES_PER_DBZ[16])
        .otherwise((code - ZERO_DBZ_8_BIT_CODE) / CODES_PER_DBZ[8])
    )


def linear_z(dbz: Column | str) -> Column:
    """Convert dBZ to the linear reflectivity factor ``10^(dBZ/10)`` in mm^6/m^3."""
    return exp(as_column(dbz) * _LOG_Z_PER_DBZ)


def is_in_dbz_range(dbz: Column | str, settings: RainSettings) -> Column:
    """Return whether a reflectivity is finite and within the range configured in ``settings``."""
    dbz = as_column(dbz)
    min_dbz = settings.min_reflectivity
    max_dbz = settings.max_reflectivity
    if not min_dbz <= max_dbz:
        return lit(False)
    above_min = dbz >= min_dbz if math.isfinite(min_dbz) else dbz > min_dbz
    below_max = dbz <= max_dbz if math.isfinite(max_dbz) else dbz < max_dbz
    return above_min & below_max


def power_law_rate(dbz: Column | str, a: Column | float, b: Column | float) -> Column:
    """Solve ``Z = a * R^b`` for the rain rate R in mm/h; return 0 unless dBZ is finite and positive.

    Working in log space needs one ``exp`` per gate instead of two much slower ``pow`` calls.
    """
    dbz = as_column(dbz)
    rate = exp((dbz * _LOG_Z_PER_DBZ - log(lit(a))) / b)
    return when((dbz > 0) & (dbz < math.inf), rate).otherwise(0.0)


def rain_rate(dbz: Column | str, relation: str = DEFAULT_RELATION) -> Column:
    """Compute the rain rate in mm/h with a named Z-R relation, or Marshall-Palmer if unknown."""
    return power_law_rate(
        dbz, *ZR_RELATIONS.get(relation, ZR_RELATIONS[DEFAULT_RELATION])
    )


def lookup_relation(name: Column | str) -> Column:
    """Look up each row's Z-R relation as ``struct(name, a, b)``, or Marshall-Palmer if unknown."""
    relations = {
        key: struct(lit(key).alias("name"), lit(a).alias("a"), lit(b).alias("b"))
        for key, (a, b) in ZR_RELATIONS.items()
    }
    matches = [
        when(as_column(name) == key, relation) for key, relation in relations.items()
    ]
    return coalesce(*matches, relations[DEFAULT_RELATION])


def intensity_category(rate: Column | str) -> Column:
    """Return the highest intensity class whose lower bound is at or below the rain rate."""
    rate = as_column(rate)
    highest_class, *middle_classes, lowest_class = reversed(INTENSITY_CLASSES)
    category = when(rate >= INTENSITY_CLASSES[highest_class], highest_class)
    for name in middle_classes:
        category = category.when(rate >= INTENSITY_CLASSES[name], name)
    return category.otherwise(lowest_class)
