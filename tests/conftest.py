import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables
from viewlytics.session import build_session

# Tests run many plans on small inputs, so the JVM's optimising JIT compiler is not worth its cost.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    derby_log_option = f"-Dderby.stream.error.file={work_dir / 'derby.log'}"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} {derby_log_option}",
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a time zone with DST to expose unintended shifts in wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of sample tables large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
