"""Completion markers that let a restarted job skip finished stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from echofall.storage import files

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    inputs: dict[str, Any],
    stage_fn: Callable[[], object],
) -> None:
    """Run ``stage_fn`` unless a previous run completed it in ``folder`` with the same ``inputs``.

    ``stage_fn`` must overwrite any partial output left by an interrupted attempt.
    """
    marker_path = f"{folder}/_stages/{name}.json"
    if files.read_json(spark, marker_path) == {"inputs": inputs, "finished": True}:
        log.info("Stage %s is already finished in %s", name, folder)
        return
    files.write_json(spark, marker_path, {"inputs": inputs, "finished": False})
    stage_fn()
    files.write_json(spark, marker_path, {"inputs": inputs, "finished": True})
