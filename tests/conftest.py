"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables at several scale factors."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from gridledger.session import build_session
from gridledger.sources import versioned

pytest.register_assert_rewrite("tests.support")

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "gridledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run hundreds of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a failure just before or after a job commits to the given table."""
    original_publish = versioned.publish

    @contextmanager
    def inject_failure(table: str, after_commit: bool = False):
        def publish_with_failure(spark, path, write):
            should_fail = f"/{table}/versions/" in path
            if after_commit or not should_fail:
                original_publish(spark, path, write)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(versioned, "publish", publish_with_failure)
            yield

    return inject_failure
