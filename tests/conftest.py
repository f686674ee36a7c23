import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from revlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="revlens-test-")
    s = build_session("local[4]", 4, app_name="revlens-tests", checkpoint_dir=scratch)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
