import os
import tempfile

import pytest

from loadwright.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, memory="8g", app_name="loadwright-tests")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-tests-"))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
