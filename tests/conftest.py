import os
import tempfile

import pytest

from formshift.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="formshift-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formshift-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
