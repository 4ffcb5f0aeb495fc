import os
import tempfile

import pytest

from mixcraft.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (required setting, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = local_session(cores="*", shuffle_partitions=8, scratch=scratch, app="mixcraft-tests")
    yield s
    s.stop()
