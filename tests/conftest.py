import os
import tempfile

import pytest

from sparkyard.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sparkyard-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
