import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.skew import SEGMENT_ROWS_SETTING
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from tests.awkward_fleet import generate_edge_case_fleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a DST transition within the sample data's date range, which exposes time zone dependence.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_fleet()
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(params=["whole", "split"])
def segmenting(request, spark):
    """Run a test twice: with default settings, and with every sensor over four rows treated as a hot key."""
    with session_settings(
        spark, {SEGMENT_ROWS_SETTING: 2} if request.param == "split" else {}
    ):
        yield
