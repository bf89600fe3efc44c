import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "2",
        # Use a large, half-hour UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Reduce planning and compilation overhead, which dominates on tiny inputs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
    }
    session = build_session("forecourt-tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def make_data(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows keyed by table name; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def odd_dir(make_data: Callable[..., str]) -> str:
    return make_data(**generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(make_data: Callable[..., str]) -> str:
    return make_data()
