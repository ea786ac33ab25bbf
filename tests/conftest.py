import os
import tempfile

import pytest

from tickwise.session import build_local_session, checkpoint_root_set


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4, extra={"spark.sql.shuffle.partitions": "8"})
    if not checkpoint_root_set(session):
        folder = tempfile.mkdtemp(prefix="tickwise-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
