import os

import pytest
from hypothesis import HealthCheck, settings

from postlake.plans.warehouse import Warehouse
from postlake.scaling import BROADCAST_LIMIT_SETTING
from postlake.session import get_or_create_session, setting
from tests.odd_tables import make_edge_case_tables, write_tables

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            # Use all cores and allow one retry per task, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def mixed_dir(spark, data_dir, tmp_path_factory):
    """Return a directory of the sample tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"), make_edge_case_tables(), beside=data_dir
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with the default broadcast limit, then with a limit of 0 to force shuffle joins."""
    with setting(
        spark, {BROADCAST_LIMIT_SETTING: "0"} if request.param == "shuffle" else {}
    ):
        yield
