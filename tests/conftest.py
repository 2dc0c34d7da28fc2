import os
import tempfile

import pytest

from regfleet.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", app="regfleet-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="regfleet-test-")
        s.sparkContext.setCheckpointDir(path)
        s.conf.set("spark.checkpoint.dir", path)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest generated data folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the generated data")
    return path
