import os

import pytest

from demandcast.session import build_session
from tests.helpers import LARGE_DATA_SETTINGS, settings

# Test jobs are too short to benefit from the JVM's optimising JIT compiler, so it is disabled.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the test datasets of each size."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the data sets"
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-input and the large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
