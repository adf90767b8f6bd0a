import os

import pytest
from pyspark.sql import SparkSession

from tests.archives import make_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample archives.", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_archive(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    """Create an archive with models and map shapes but no comments, submissions, labels or dumps."""
    return write_archive(tmp_path_factory.mktemp("empty"))
