import os
import tempfile
from pathlib import Path

import pytest

from civicpanel.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="civicpanel-test-")
    session = build_session(
        master="local[4]", app="civicpanel-tests", shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
