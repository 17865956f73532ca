import os
from pathlib import Path

import pytest

from tallyhouse.operators.skew import BROADCAST_BYTES_SETTING, KEY_ROWS_SETTING
from tallyhouse.session import build_session
from tests.awkward_inputs import generate_edge_case_inputs
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tiny inputs do not benefit from the optimising JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a large UTC offset to expose accidental time zone conversions.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Return a session that salts tiny inputs: no broadcasts and a five-row hot key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    session.conf.set(KEY_ROWS_SETTING, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")
