import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mashtun.lake import Lake
from mashtun.sources.scratch import Scratch
from tests import awkward_tables
from tests.support import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's slower, optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case, sample and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir
