import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starcast.session import build_session
from starcast.sources.sized import BROADCAST_BYTES_KEY
from tests.odd_rows import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session with a time zone far from UTC, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Realistic tables with about 7,000 training ratings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Realistic tables with about 70,000 training ratings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A few hundred edge-case rows with nulls, duplicates, hot keys and extreme values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths by lowering the broadcast and hot-key thresholds."""
    monkeypatch.setattr("starcast.operators.joins._PROBE_SHARE", 1.0)
    monkeypatch.setattr("starcast.operators.joins._HOT_PROBE_ROWS", 20)
    with settings(
        spark,
        {BROADCAST_BYTES_KEY: "400", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
