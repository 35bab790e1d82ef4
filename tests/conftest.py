"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from riskloom.operators.skew import MIN_SLICE_ROWS_CONF
from riskloom.runtime import build_session
from tests.support import settings_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    """Return the directory of sample tables with about a thousand records."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the directory of sample tables with enough training records to evaluate a model."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the large-table code paths: sliced groups and salted joins."""
    with settings_of(
        spark, {MIN_SLICE_ROWS_CONF: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
