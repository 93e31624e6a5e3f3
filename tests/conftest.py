"""Shared fixtures for the Spark session and source data folders."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session, session_settings
from tests import made_up

# The suite runs thousands of tiny jobs, which produce a lot of generated code and short-lived objects.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


def _make_stage_metric_counter(
    spark: SparkSession, metric: str
) -> Callable[[Callable[[], object]], int]:
    jvm_context = spark.sparkContext._jsc.sc()

    def list_jobs():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None)

    def measure(action: Callable[[], object]) -> int:
        spark.range(1).count()
        baseline_job_id = list_jobs().head().jobId()
        stage_ids = set()
        action()
        for job_id in range(baseline_job_id + 1, list_jobs().head().jobId() + 1):
            stage_ids.update(
                spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
            )
        tracked_ids = (
            stage_id
            for stage_id in stage_ids
            if spark.sparkContext.statusTracker().getStageInfo(stage_id)
        )
        return sum(
            getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in tracked_ids
        )

    return measure


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and reports its shuffle write bytes."""
    return _make_stage_metric_counter(spark, "shuffleWriteBytes")


@pytest.fixture
def rows_read(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and reports how many rows it read from files."""
    return _make_stage_metric_counter(spark, "inputRecords")


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder of edge-case sources with few distinct keys and many ties, nulls, duplicates and outliers."""
    return made_up.write_sources(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder of empty source tables."""
    return made_up.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a new source folder from lists of rows keyed by table name."""
    return lambda **tables: made_up.write_sources(
        tmp_path_factory.mktemp("sources"), **tables
    )
