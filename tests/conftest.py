from __future__ import annotations

import os
import tempfile

import pytest

from starforge.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="starforge-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]", app_name="starforge-tests", shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]

