"""Export requests, each specifying a volume, reflectivity range, Z-R relation and format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnan, lit, pmod, when, xxhash64

from echofall.columns import CATEGORY, DBZ, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.geometry import has_valid_coordinates
from echofall.functions.numeric import is_finite
from echofall.functions.reflectivity import (
    intensity_category,
    lookup_relation,
    power_law_rate,
)
from echofall.operators.partitioning import estimate_task_count
from echofall.operators.sites import with_site_settings
from echofall.operators.surface import RAINFALL_COLUMNS, with_altitude
from echofall.settings import DEFAULT_FORMAT, DEFAULT_RAIN, JSON_FORMATS

# A volume's requests are split into shards of about this size, each processed by one task.
REQUESTS_PER_SHARD = 16

SHARD_KEY = [*VOLUME_KEY, "share"]


def effective_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and use defaults for missing bounds and unknown relations or formats."""
    relation = lookup_relation("zr_relation")
    raw_format = col("format_type")
    format_type = when(raw_format.isin(*JSON_FORMATS), raw_format).otherwise(
        DEFAULT_FORMAT
    )
    default_min = DEFAULT_RAIN.min_reflectivity
    default_max = DEFAULT_RAIN.max_reflectivity
    return requests.distinct().withColumns(
        {
            "min_reflectivity": coalesce("min_reflectivity", lit(default_min)),
            "max_reflectivity": coalesce("max_reflectivity", lit(default_max)),
            "zr_relation": relation["name"],
            "zr_a": relation["a"],
            "zr_b": relation["b"],
            "format_type": format_type,
        }
    )


def select_requested_echoes(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    sites: DataFrame | None,
    requests: DataFrame,
) -> DataFrame:
    """Return the requested volumes' valid gates, before filtering by reflectivity range."""
    requested_sweeps = selected_sweeps.join(requests, VOLUME_KEY, "semi")
    echoes = gates.filter(has_valid_coordinates() & is_finite(DBZ)).join(
        requested_sweeps, SWEEP_KEY
    )
    columns = [name for name in RAINFALL_COLUMNS if name not in (RATE, CATEGORY)]
    return with_altitude(with_site_settings(echoes, sites)).select(
        *columns, "lat", "lon"
    )


def apply_row_settings(echoes: DataFrame) -> DataFrame:
    """Filter echoes and compute rain rates using each row's reflectivity range and Z-R relation."""
    # Spark orders NaN above every number, so a NaN upper bound must be excluded explicitly.
    in_dbz_range = col(DBZ).between(col("min_reflectivity"), col("max_reflectivity"))
    return (
        echoes.filter(in_dbz_range & ~isnan("max_reflectivity"))
        .withColumn(RATE, power_law_rate(DBZ, col("zr_a"), col("zr_b")))
        .withColumn(CATEGORY, intensity_category(RATE))
    )


def assign_request_shards(requests: DataFrame) -> DataFrame:
    """Add ``share``, the request's shard ID within its volume; null if no volume is specified."""
    shard_counts = requests.groupBy(*VOLUME_KEY).agg(
        ceil(F.count("*") / REQUESTS_PER_SHARD).alias("n")
    )
    shard_id = pmod(xxhash64("request_id"), col("n"))
    return (
        requests.join(shard_counts, VOLUME_KEY, "left")
        .withColumn("share", shard_id)
        .drop("n")
    )


def build_request_points(echoes: DataFrame, sharded_requests: DataFrame) -> DataFrame:
    """Return the rain points for each request.

    Echoes are replicated once per shard before the join with requests. This salting spreads a
    heavily requested volume across tasks, and the much larger result needs no further shuffle.
    """
    replicated = echoes.join(sharded_requests.select(*SHARD_KEY).distinct(), VOLUME_KEY)
    repartitioned = replicated.repartition(estimate_task_count(echoes), *SHARD_KEY)
    return apply_row_settings(repartitioned.join(sharded_requests, SHARD_KEY))


def summarize_request_outcomes(
    requests: DataFrame, sweeps: DataFrame, echoes: DataFrame
) -> DataFrame:
    """Return each request's status, effective settings, point count and rain rate statistics.

    Echoes are pre-aggregated, so requests join to distinct reflectivities instead of every point.
    """
    count = col("count")
    request_stats = (
        build_request_points(echoes.groupBy(*VOLUME_KEY, DBZ).count(), requests)
        .groupBy("request_id")
        .agg(
            F.sum(count).alias("points"),
            (F.sum(count * col(RATE)) / F.sum(count)).alias("mean_rate"),
            F.max(RATE).alias("max_rate"),
        )
    )
    known_volumes = sweeps.select(*VOLUME_KEY, lit(True).alias("is_known")).distinct()
    status = (
        when(col("is_known").isNull(), "not_found")
        .when(col("points").isNull(), "no_valid_data")
        .otherwise("ok")
    )
    return (
        requests.join(known_volumes, VOLUME_KEY, "left")
        .join(request_stats, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            col("zr_relation").alias("relation_used"),
            col("format_type").alias("format_used"),
            coalesce("points", lit(0)).alias("total_points"),
            "mean_rate",
            "max_rate",
        )
    )
