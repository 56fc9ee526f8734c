import os
from pathlib import Path

import pytest

from pagetide.operators.joins import BROADCAST_BYTES_SETTING
from pagetide.session import build_session, temporary_settings
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once, to mimic cluster behavior.

    The time zone has a half-hour offset and daylight saving time; neither should affect results.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Force joins onto the code path for tables that are too large to broadcast."""
    settings = {
        BROADCAST_BYTES_SETTING: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
