import os
import tempfile

import pytest

from tabscore.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabscore-tests-")
    session = build_session("local[4]", app_name="tabscore-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
