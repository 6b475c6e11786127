import os
import sys
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.cli import SESSION_SETTINGS
from tallyhouse.compliance.customers import MASKING_SECRET_CONF_KEY
from tests.awkward_bank import EdgeCaseBankGenerator
from tests.feeds import write_feed, write_feeds

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of queries too short to benefit from the JVM's optimising JIT compiler. They also write
# thousands of small files, and Hadoop spawns a subprocess for each one.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=1g",
    "-XX:+UseParallelGC",
    *(
        ["-XX:+UseTransparentHugePages", "-Djdk.lang.Process.launchMechanism=VFORK"]
        if sys.platform == "linux"
        else []
    ),
)


@pytest.fixture(scope="session")
def settings(tmp_path_factory) -> dict[str, str]:
    return {
        **SESSION_SETTINGS,
        "spark.master": "local[*]",
        "spark.eventLog.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
        # Dummy secret for tests only.
        MASKING_SECRET_CONF_KEY: "secret of the test session",
    }


@pytest.fixture(scope="module")
def spark(settings):
    with SparkSession.Builder().config(map=settings).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the 400-customer sample dataset."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """Return the path to the 4,000-customer sample dataset, which is large enough for model evaluation."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseBankGenerator(seed=1).feeds()
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that writes the given feeds to a new source directory on each call."""
    return lambda **feeds: write_feeds(tmp_path_factory.mktemp("source"), **feeds)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, landing):
    """Return a function that writes a file to the landing directory atomically, as file stream sources require."""
    file_counter = count()

    def write_landing_file(feed: str, *rows: dict) -> None:
        temp_file = Path(landing, "_draft")
        write_feed(temp_file, feed, list(rows))
        temp_file.rename(temp_file.with_name(f"{next(file_counter)}.parquet"))

    return write_landing_file


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore the original values on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
