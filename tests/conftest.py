import os

import pytest
from pyspark.sql import SparkSession

from quotemill.sources.serving import get_embedded_database
from tests.awkward import make_edge_case_tables
from tests.support import make_arrow_table, require_env_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # Disable the optimising JIT compiler; test queries finish too quickly to benefit from it.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows using the named standard table's schema."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture(scope="session")
def quotes(table):
    return lambda *rows: table("raw_quotes", rows)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(require_env_folder("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(require_env_folder("TEST_DATA_DIR"), "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    return get_embedded_database(spark, str(tmp_path / "database"))
