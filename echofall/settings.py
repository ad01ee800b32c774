"""Job configuration: the reflectivity range, the Z-R relation and the default radar site."""

from __future__ import annotations

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)

# Coefficients (a, b) of Z = a * R^b, with Z in mm^6/m^3 and the rain rate R in mm/h.
ZR_RELATIONS = {
    "marshall_palmer": (200.0, 1.6),
    "tropical": (300.0, 1.4),
    "convective": (486.0, 1.37),
    "stratiform": (223.0, 1.53),
}
DEFAULT_RELATION = "marshall_palmer"

JSON_FORMATS = ("records", "geojson", "summary")
DEFAULT_FORMAT = "records"

# Elevation angle in degrees assumed for sweeps from raw files, which do not record one.
DEFAULT_ELEVATION = 0.5


@dataclass(frozen=True)
class RainSettings:
    """The valid reflectivity range (inclusive) and the Z-R relation used to compute rain rates.

    An unknown relation falls back to Marshall-Palmer, so ``relation`` always names the one in use.
    """

    min_reflectivity: float = -10.0
    max_reflectivity: float = 60.0
    relation: str = DEFAULT_RELATION

    def __post_init__(self) -> None:
        if self.relation not in ZR_RELATIONS:
            log.warning(
                "Unknown Z-R relation %r; using %s", self.relation, DEFAULT_RELATION
            )
            object.__setattr__(self, "relation", DEFAULT_RELATION)


@dataclass(frozen=True)
class SiteSettings:
    """Default position (degrees), altitude (metres) and range for missing site table values."""

    lat: float = 22.5697
    lon: float = 88.3697
    alt: float = 30.0
    max_range_km: float = 250.0


@dataclass(frozen=True)
class Publication:
    """Archive publishing options: SQL table prefix, producing institution and gate bucket count.

    The prefix may be qualified with a database name. Each date partition has one file per moment
    and bucket, and joins run one task per bucket. With ``buckets=0``, an existing archive keeps
    its bucket count and a new archive gets one bucket per core.
    """

    table_prefix: str = "radar"
    institution: str = ""
    buckets: int = 0


DEFAULT_SITE = SiteSettings()

# Live products and export requests default to the wide reflectivity range; archive products use
# settings tuned for monsoon rainfall.
DEFAULT_RAIN = RainSettings()
OPERATIONAL_RAIN = RainSettings(
    min_reflectivity=0.0, max_reflectivity=60.0, relation="tropical"
)
