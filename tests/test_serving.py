"""Tests for the load job and the end-to-end pipeline, using a database embedded in the Spark process."""

import math
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from quotemill.queries.dashboard import YEARLY_TRENDS_SQL
from quotemill.sources import serving
from quotemill.sources.serving import (
    ServingError,
    count_rows,
    read_serving_table,
    truncate_and_load,
)
from tests.support import (
    assert_rows,
    configured,
    day,
    quote,
)

DAYS = [day("2024-01-01") + timedelta(days=offset) for offset in range(40)]


@pytest.mark.parametrize("columns, redone", [(["name", "date"], 3), (["name"], 41)])
def test_duplicate_task_commit_reloads_only_affected_dates(
    spark, quotes, database, columns, redone
):
    source_df = quotes(quote(on=None), *(quote(on=quote_date) for quote_date in DAYS))
    duplicate_df = source_df.filter("date IS NULL OR date < '2024-01-03'").select(
        *columns
    )
    df = source_df.select(*columns)
    save, write_counts = DataFrameWriter.save, []

    def save_with_task_retry(writer):
        save(writer)
        if not write_counts:
            save(
                duplicate_df.write.format("jdbc")
                .options(**database.options(dbtable="quotes_master"))
                .mode("append")
            )
        write_counts.append(writer._df.count())

    with mock.patch.object(DataFrameWriter, "save", save_with_task_retry):
        truncate_and_load(df, replace(database, writers=4), "master")
    assert write_counts == [41, redone] and count_rows(spark, database, "master") == 41
    assert_rows(read_serving_table(spark, database, "master"), df)


@pytest.mark.parametrize(
    "dates",
    [
        [*DAYS * 3, None, day("9999-12-31"), day("0001-01-01")],
        [*DAYS, *DAYS[:1] * 40, *[None] * 40],
        None,
    ],
    ids=["stray years", "heavy dates", "no date column"],
)
@pytest.mark.parametrize("readers", [1, 8])
def test_read_partitions_are_at_most_twice_the_average_size(
    spark, quotes, database, dates, readers
):
    source_df = quotes(
        *(
            quote("x" * (i % 23), quote_date)
            for i, quote_date in enumerate(dates or DAYS * 3)
        )
    )
    source_df = source_df if dates else source_df.drop("date")
    truncate_and_load(source_df, database, "master")
    result_df = read_serving_table(spark, replace(database, readers=readers), "master")
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / readers
    assert_rows(result_df, source_df)


def test_database_is_resolved_from_session_config(spark):
    # The JDBC URL and credentials are dummy values.
    conf = {
        "url": "jdbc:postgresql://db.example/prices",
        "user": "loader",
        "password": "not-a-secret",
    }
    with configured(
        spark, {serving.SETTINGS_PREFIX + key: value for key, value in conf.items()}
    ):
        database = serving.get_session_database(spark)
    assert conf.items() < database.options().items()
    assert "not-a-secret" not in repr(database)
    with mock.patch.object(serving, "runs_in_one_process", return_value=False):
        with pytest.raises(ServingError, match="all executors can reach"):
            serving.get_session_database(spark)
