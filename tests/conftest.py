import os

import pytest
from hypothesis import settings

from panelflow.runtime import build_session
from tests import awkward

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "panelflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    """Return the path to a copy of the small tables with synthetic edge-case rows added."""
    target = tmp_path_factory.mktemp("awkward")
    return awkward.write_tables(small_tables, target, awkward.add_awkward_rows)
