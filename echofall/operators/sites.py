"""Enrich rows with their radar site's settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, isnan, lit, when

from echofall.columns import VOLUME_KEY
from echofall.functions.numeric import finite_or_default
from echofall.settings import DEFAULT_SITE, SiteSettings

SITE_COLUMNS = ("lat", "lon", "alt", "max_range_km")


def with_site_settings(
    df: DataFrame,
    sites: DataFrame | None,
    columns: Sequence[str] = SITE_COLUMNS,
    fallback: SiteSettings = DEFAULT_SITE,
) -> DataFrame:
    """Add site settings to each row, using ``fallback`` for missing or non-finite values.

    If ``sites`` has a ``volume_time`` column, it is part of the join key and settings apply per
    volume. There is no broadcast hint because Spark checks the site table's size itself.
    """
    defaults = {name: lit(float(asdict(fallback)[name])) for name in columns}
    if sites is None:
        return df.withColumns(defaults)
    join_keys = [name for name in VOLUME_KEY if name in sites.columns]
    return df.join(sites.select(*join_keys, *columns), join_keys, "left").withColumns(
        {name: finite_or_default(name, default) for name, default in defaults.items()}
    )


def with_site_settings_and_defaults(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Apply ``with_site_settings`` and list the defaulted settings in ``defaults_used``."""
    nan_fallback = SiteSettings(**dict.fromkeys(SITE_COLUMNS, math.nan))
    missing = array_compact(array(*(when(isnan(name), name) for name in SITE_COLUMNS)))
    settings = {
        name: finite_or_default(name, value)
        for name, value in asdict(DEFAULT_SITE).items()
    }
    joined = with_site_settings(df, sites, fallback=nan_fallback)
    return joined.withColumn("defaults_used", missing).withColumns(settings)
