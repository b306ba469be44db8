import os
from datetime import datetime

import pytest

from tallyhouse.session import build_session, settings
from tallyhouse.storage.audit_log import AuditLog
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark():
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large data."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture
def log(spark, tmp_path):
    return AuditLog(spark, str(tmp_path / "log"), datetime(2025, 12, 31, 18, 30))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a data directory containing the small dataset plus ``EDGE_CASE_ROWS``."""
    return write_folder(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, on_top_of=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})
