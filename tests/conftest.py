import os

import pytest

from meterline.session import build_session
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "meterline-tests",
        master="local[*]",
        shuffle_partitions=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes any code that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
