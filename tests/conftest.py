import os
from pathlib import Path

import pytest

from keelsync.session import build_session
from keelsync.sources.folders import Folder
from tests.awkward import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST so that any dependence on the session time zone fails the tests.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the standard tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
