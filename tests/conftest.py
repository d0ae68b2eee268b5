import os
from pathlib import Path

import pytest

from sensorlake.session import start_session
from sensorlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with one task retry. Its time zone is far from UTC to expose time zone bugs."""
    session = start_session(
        "sensorlake-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # Jobs on tiny tables finish too quickly to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
