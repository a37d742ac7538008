import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from panefold.session import build_session, ensure_shared_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("panefold-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_shared_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
