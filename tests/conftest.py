import os
from pathlib import Path

import pytest

from dimsync.queries.shop import create_namespace
from dimsync.session import build_session, local_settings
from tests.model.shop import ShopModel
from tests.support.tables import write_shop
from tests.support.unruly_shop import EdgeCaseShopGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(cores=8),
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("dimsync-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def namespace(spark):
    return create_namespace(spark, "test")


@pytest.fixture(scope="session")
def sample_shop():
    return ShopModel(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory):
    return EdgeCaseShopGenerator(seed=1).write(tmp_path_factory.mktemp("unruly_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="session", params=["sample_shop", "unruly_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)
