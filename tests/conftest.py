import os
import tempfile

import pytest

from geotrips.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geotrips-test-")
    session = build_session(
        "local[4]",
        app_name="geotrips-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=f"{scratch}/checkpoints",
        spark__sql__warehouse__dir=f"{scratch}/warehouse",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="geotrips-case-")
