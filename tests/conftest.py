"""Shared fixtures: a Spark session and the sample, edge-case and empty datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir

import pytest

from echofall.jobs import JOBS
from echofall.session import build_session
from echofall.sources.tables import SCHEMAS
from tests.awkward_network import generate_edge_case_tables
from tests.builders import write_tables

# The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any dependence on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Start from a temp directory so that workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Return a function that looks up a job's result for a dataset, as an Arrow table.

    A small job leaves most cores idle, so all ``job`` and ``tables`` combinations in the module's
    selected tests run concurrently up front. A job's error is raised in the test that requests it.
    """

    def run_job(job: str, folder: str):
        return JOBS[job](spark, folder).toArrow()

    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "result_of" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            (job, tables): pool.submit(
                run_job, job, request.getfixturevalue(f"{tables}_dir")
            )
            for job, tables in cases
        }
    return lambda job, tables: futures[job, tables].result()


@pytest.fixture
def with_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys, with_conf):
    """Return a function that captures a DataFrame's physical plan as a string."""
    with_conf({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
