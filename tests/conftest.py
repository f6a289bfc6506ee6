import os

import pytest

from opsanalytics.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("opsanalytics-tests", "local[8]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
