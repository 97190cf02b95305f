import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import LARGE_DATA_CONF
from weightbook.queries.sandbox import Sandbox
from weightbook.session import build_session, preferring

# The tests run thousands of jobs on a few rows each, so per-job overhead dominates the runtime.
_SMALL_JOB_CONF = {
    "spark.default.parallelism": "2",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
        "-XX:+UseParallelGC -Xms2g -Djdk.lang.Process.launchMechanism=VFORK"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf | _SMALL_JOB_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large datasets."""
    with preferring(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def sandbox(spark: SparkSession) -> Sandbox:
    return Sandbox(spark)
