"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from eventweir.session import build_session
from eventweir.sinks.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.tables import write_dataset

# Without Hadoop's native library, the default manager spawns several processes per local file.
PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpointFileManagerClass": PLAIN_CHECKPOINT_FILES,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["awkward_dir", "typical_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
