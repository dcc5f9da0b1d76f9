"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from tallymill import cli, settings
from tallymill.session import build_session
from tests.support import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared local SparkSession that retries a failed task once, to mimic a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    with pytest.MonkeyPatch.context() as patch:
        # Disable the JVM's optimising JIT compiler, which would double the CPU time of these thousands of tiny jobs.
        patch.setenv(
            "JAVA_TOOL_OPTIONS",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            prepend=" ",
        )
        session = build_session("tests", "local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of sample tables large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Provide a factory that writes tables given as `name=rows` to a new directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def as_if_large(spark):
    """Lower the hot-key and broadcast thresholds so a few rows exercise the code paths for large, skewed tables."""
    conf = {
        settings.HOT_KEY_ROWS_CONF: 2,
        settings.BROADCAST_BYTES_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default thresholds and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command
