import os
from pathlib import Path

import pytest

from barsieve.session import build_session
from tests.build import write_inputs
from tests.messy import write_messy_inputs
from tests.side_by_side import is_independent, run_module_concurrently

OUTCOME_KEY = pytest.StashKey()


def pytest_pyfunc_call(pyfuncitem):
    if not is_independent(pyfuncitem):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        for item, outcome in run_module_concurrently(pyfuncitem).items():
            item.stash[OUTCOME_KEY] = outcome
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving and a half-hour offset exposes any reliance on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_messy_inputs(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
