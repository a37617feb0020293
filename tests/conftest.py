import os
from pathlib import Path

import pytest

from clicktide.session import get_session
from clicktide.sinks.store import Store
from clicktide.streaming.memory import StateCache
from tests.awkward import build_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark():
    """Create a small local session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = get_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "tables")


@pytest.fixture
def state_loads(monkeypatch) -> list[StateCache]:
    """Record the ``StateCache`` of each stream started with its lookups in the state store."""
    attached_caches = []
    original_attach = StateCache.attach

    def spy_attach(self, snapshot):
        attached_caches.append(self)
        return original_attach(self, snapshot)

    monkeypatch.setattr(StateCache, "attach", spy_attach)
    return attached_caches
