import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from contrail.session import local_session

    session = local_session(4, shuffle_partitions=8, app="contrail-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="contrail-test-")
