import os
from pathlib import Path

import pytest

from shoptide.session import create_local_session
from tests import made_up
from tests.support import JobHarness


@pytest.fixture(scope="session")
def spark():
    settings = {
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        # Tests are too short to benefit from the optimising JIT compiler, and none read the query plans in Spark's logs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
    }
    session = create_local_session(8, "6g", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def fine_shares(spark):
    """Raise the shuffle partition count so keys with a few percent of rows are hot and small inputs get many slices."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def stage(spark, tmp_path):
    return JobHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> Path:
    """Return a directory of synthetic input tables with dense, skewed and dirty data."""
    return made_up.write_tables(
        made_up.generate_dense_tables(), tmp_path_factory.mktemp("crowded")
    )
