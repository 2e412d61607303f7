import os
from pathlib import Path

import pytest

from gridcarbon import build_session
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.sources.factors import get_builtin_factors
from gridcarbon.sources.folder import Folder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

PROJECT_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(PROJECT_ROOT),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_dir(name):
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return f"{root}/{name}"


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def factors(spark):
    return get_builtin_factors(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
