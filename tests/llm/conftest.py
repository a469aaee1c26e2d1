import pytest

from tests.support import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
