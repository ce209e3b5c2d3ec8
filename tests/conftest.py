import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from sojourn import build_session
from tests.awkward_plant import write_edge_case_plant

# The JVM competes for CPU, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark",
    database=None,
    deadline=None,
    max_examples=500,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests run many tiny plans once each, so the optimising JIT compiler isn't worth its overhead.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test. Passing None unsets the key."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        set_conf(name, value)


@pytest.fixture(scope="session")
def given_tables() -> str:
    """Return the root directory of the provided datasets. Abort the test run if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def given_plant(given_tables: str) -> str:
    """Return the directory of the smallest provided dataset."""
    return os.path.join(given_tables, "sf0.001")


@pytest.fixture(scope="session")
def larger_plant(given_tables: str) -> str:
    """Return the directory of a provided dataset large enough for model training."""
    return os.path.join(given_tables, "sf0.1")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small dataset consisting mostly of edge cases and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_plant(data_dir)
    return str(data_dir)


@pytest.fixture(params=["given_plant", "awkward_plant"])
def plant(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the directories of both small datasets."""
    return request.getfixturevalue(request.param)
