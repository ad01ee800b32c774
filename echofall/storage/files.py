"""Helpers for directories and small metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Check up to this many paths per directory individually, since a full listing may be much larger.
_MAX_SINGLE_LOOKUPS = 8


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's Path class and configuration, cached because each costs a JVM round trip."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists; otherwise fail fast with an error naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot read {what}: {path} does not exist")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same on every executor."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``; empty if the directory is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM to fetch them all in a single round trip.
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    to_scala_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray
    joined_paths = to_scala_seq(to_paths(file_system.listStatus(hadoop_path))).mkString(
        "\0"
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if name.startswith(prefix))


def find_existing_paths(
    spark: SparkSession, folder: str, paths: Iterable[str]
) -> set[str]:
    """Return the ``paths`` that exist under ``folder``, using one listing for many siblings."""
    paths_by_parent = defaultdict(dict)
    existing = set()
    for path in paths:
        parent, _, name = f"{folder}/{path}".rpartition("/")
        paths_by_parent[parent][name] = path
    for parent, by_name in paths_by_parent.items():
        if len(by_name) > _MAX_SINGLE_LOOKUPS:
            existing.update(
                by_name[name] for name in list_names(spark, parent) if name in by_name
            )
        else:
            existing.update(
                path for path in by_name.values() if exists(spark, f"{folder}/{path}")
            )
    return existing


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory that is deleted when the context exits."""
    folder = create_temp_dir(spark, parent, prefix)
    file_system, hadoop_path = _resolve_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; fail if the target already exists."""
    file_system, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was written by another run")
    file_system.mkdirs(target_path.getParent())
    path_class, _ = _get_hadoop_handles(spark.sparkContext)
    if not file_system.rename(path_class(source), target_path):
        raise OSError(f"Cannot move {source} to {target}")


def archive_output(spark: SparkSession, folder: str, name: str) -> None:
    """Move previous output to ``<folder>/_replaced``, where a retention job can clean it up."""
    move(spark, f"{folder}/{name}", f"{folder}/_replaced/{uuid.uuid4().hex}/{name}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the write location for ``path``, which is a staging path if output already exists.

    Existing output stays in place until the write completes, and is then archived, not deleted.
    """
    if not exists(spark, path):
        yield path
        return
    folder, _, name = qualify_path(spark, path).rpartition("/")
    staging_path = f"{create_temp_dir(spark, folder, '_draft')}/{name}"
    yield staging_path
    archive_output(spark, folder, name)
    move(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, returning None if it is missing or only partially written."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
