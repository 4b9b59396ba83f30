"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ebbwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
IGNORED_LISTENER_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    if active_session := SparkSession.getActiveSession():
        return active_session
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ebbwatch-tests",
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(IGNORED_LISTENER_EVENTS),
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def event_log(spark):
    [path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with path.open() as log_file:
        yield log_file


@pytest.fixture(autouse=True)
def new_events(spark, event_log):
    """Yield a function that returns the test's Spark events; fail on unscalable plan operators."""
    events = []

    def read_events():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        events.extend(event_log.readlines())
        return events

    yield read_events
    assert not {
        op for event in read_events() for op in UNSCALABLE_PLAN_OPERATORS if op in event
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
