"""SparkSession helpers and recommended configuration. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sweeps table too large to broadcast still fits a shuffled hash join, which avoids a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Gates compress to a few bytes each, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Gates are already grouped by output partition, so skip the writer's redundant sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session, and code compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
_SESSION_CONF_LOCK = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("echofall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Clone a session with config overrides. Jobs in the original session are not affected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def filled_in(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply ``conf`` as defaults for keys that are not set in the session.

    A process-wide lock is held for the duration of the block, so keep the block short.
    """
    with _SESSION_CONF_LOCK:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, conf[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
