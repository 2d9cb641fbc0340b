import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from starload.session import build_session

    scratch = tempfile.mkdtemp(prefix="starload-tests-")
    s = build_session("local[8]", 8, conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="starload-case-")
