import os
import tempfile

import pytest

from tessera.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tessera-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(os.path.dirname(data_dir("sf0.001")), "odd")
