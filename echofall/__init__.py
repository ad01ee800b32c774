"""Weather-radar rainfall on Spark: from raw volume files to rain tables, maps and live products."""

import sys

from pyspark import cloudpickle

from echofall.settings import (
    DEFAULT_RAIN,
    DEFAULT_SITE,
    OPERATIONAL_RAIN,
    Publication,
    RainSettings,
    SiteSettings,
)

__all__ = [
    "DEFAULT_RAIN",
    "DEFAULT_SITE",
    "OPERATIONAL_RAIN",
    "Publication",
    "RainSettings",
    "SiteSettings",
]
__version__ = "0.1.0"

# Pickle by value so the helpers that run in Python workers are serialized with their tasks.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
