import os

import pytest

from lexigrade.runtime.session import local_session

SPARK_CONF = {
    "spark.log.level": "OFF",
    # Retry failed tasks once, and prevent workers from importing the package from the working directory.
    "spark.master": "local[8,2]",
    "spark.executorEnv.PYTHONSAFEPATH": "1",
    # Disable the JVM's optimising JIT compiler: its overhead outweighs the speedup on such small tables.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def _get_data_dir(scale_factor):
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(data_root, scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, settings=SPARK_CONF)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the default dataset directory for result comparisons."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """Return the dataset directory for models that need more training data."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def run(spark):
    """Run a named query and return its rows as dictionaries."""
    return lambda query, input_dir: query(spark, input_dir).toArrow().to_pylist()
