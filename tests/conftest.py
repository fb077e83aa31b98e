"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tillworks.session import build_session

# The tests run many short queries, which do not benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={temp_dir}",
        # On a local filesystem, the default checkpoint file manager spawns several processes per file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillworks-tests", "local[*]", spark_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
