import os

import pytest

from footfall.session import get_session
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # A half-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
