import os

import pytest

from cardwarden.session import build_session
from cardwarden.storage.warehouse import Warehouse
from tests.support.awkward import write_edge_case_extract
from tests.support.frames import LARGE_INPUT_CONF, settings
from tests.support.tiny_bank import create_sample_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request, spark):
    """Run a test with both the small-input and large-input execution strategies."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def test_data():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_extract(test_data):
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_extract(test_data):
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["ordinary", "awkward"])
def extract(request):
    """Provide typical data with the default strategies, then edge-case data with the large-input strategies."""
    if request.param == "ordinary":
        return request.getfixturevalue("small_extract")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_extract")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def bank(spark):
    return create_sample_bank(spark)
