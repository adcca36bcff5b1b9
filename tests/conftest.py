import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clicklake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicklake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def mid_root(request):
    """The mid-size tables and a small copy full of NULLs, repeats and repeated keys."""
    if request.param == "odd":
        return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_root(request.param)
