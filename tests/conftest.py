import os
import tempfile

import pytest

from churnlake import jobs
from churnlake.session import get_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "churnlake-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.driver.memory": "6g", "spark.sql.session.timeZone": "UTC",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="churnlake-test-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="churnlake-test-")


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture(autouse=True)
def run_time(monkeypatch):
    """Jobs record this moment as their run time, as the SQL statements do."""
    monkeypatch.setattr(jobs, "RUN_TS", "2026-07-01 00:00:00")
