import os
import sys
import uuid
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from churnwise.session import build_session

SCRATCH = Path("/tmp") / f"churnwise-tests-{uuid.uuid4().hex[:8]}"


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.churnwise.output.dir": str(SCRATCH / "out"),
            "spark.sql.warehouse.dir": str(SCRATCH / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(str(SCRATCH / "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def scratch() -> Path:
    SCRATCH.mkdir(parents=True, exist_ok=True)
    return SCRATCH


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
