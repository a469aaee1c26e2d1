"""Tests for merges, backfills and daily refreshes: reruns, interruptions and which data is rewritten."""

from typing import NamedTuple
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from quotemill.operators.cleaning import select_master_columns
from quotemill.settings import PARTITION_ROWS
from quotemill.sources.tables import stream_table
from quotemill.streaming.tables import MasterUpsert
from tests.support import (
    NAN,
    LOW_BROADCAST_LIMIT_CONF,
    assert_rows,
    configured,
    day,
    max_shuffle_rows,
    make_message,
    quote,
    total_shuffle_rows,
    write_tables,
)

STORED_QUOTES = [
    quote("Leek", "2023-05-01"),
    quote("Leek", "2024-03-01", NAN),
    quote("Kale", None, location=None),
]
FEED = [
    make_message(1, "2024-03-02", "Leek", "2024-03-01", 11.0),
    make_message(2, "2024-03-02", "Leek", "2024-03-01", 12.0, name="Onion"),
    make_message(3, "2024-03-01", "Leek", "2024-03-01", 13.0),
    make_message(4, "2024-03-01", "Kale", None, None, None),
    make_message(5, "2024-03-01", "Okra", "2024-04-01"),
    make_message(6, "2024-03-01", None),
]
EXPECTED_MERGED = [
    ("Leek", 10.0, "kept"),
    ("Onion", 12.0, "updated"),
    ("Kale", None, "updated"),
    ("Okra", 10.0, "inserted"),
]

# A table of 4,000 quotes, with corrections to the first 200 rows.
BULK_QUOTES = [
    quote(f"Leek {i}", dt) for i in range(2_000) for dt in ("2023-05-01", "2024-05-01")
]
CORRECTED_QUOTES = [row | {"average": 7.0} for row in BULK_QUOTES[:200]]
CORRECTIONS = [
    make_message(message_id, "2025-01-01") | row
    for message_id, row in enumerate(CORRECTED_QUOTES)
]


class PartitionCase(NamedTuple):
    """A partition row limit and the expected partitions of the two dated rows in `STORED_QUOTES`."""

    rows: int
    older: str
    newer: str


@pytest.fixture(
    params=[
        PartitionCase(1000, "2023", "2024"),
        PartitionCase(100, "2023-05", "2024-03"),
        PartitionCase(10, "2023-05-01", "2024-03-01"),
    ],
    ids=["year", "month", "day"],
)
def period(spark, request):
    with configured(spark, {PARTITION_ROWS.key: request.param.rows}):
        yield request.param


@pytest.fixture
def feed(table):
    return table("quote_feed", FEED)


def count_rows_per_file(folder) -> dict:
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


def spy_on_parquet_writes():
    return mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    )


def test_streaming_upsert_does_not_shuffle_unchanged_quotes(spark, quotes, tmp_path):
    stream_df = stream_table(
        spark, write_tables(tmp_path, quote_feed=CORRECTIONS), "quote_feed"
    )
    with configured(spark, LOW_BROADCAST_LIMIT_CONF):
        merged_df = MasterUpsert(
            spark, str(tmp_path / "job"), quotes(*BULK_QUOTES)
        ).catch_up(stream_df)
        assert 200 <= max_shuffle_rows(merged_df) < 500
    assert_rows(select_master_columns(merged_df), CORRECTED_QUOTES + BULK_QUOTES[200:])


def test_streaming_upsert_shuffles_changed_quotes_once_regardless_of_projection(
    spark, quotes, tmp_path
):
    stream_df = stream_table(
        spark, write_tables(tmp_path, quote_feed=CORRECTIONS), "quote_feed"
    )
    with configured(spark, LOW_BROADCAST_LIMIT_CONF):
        merged_df = MasterUpsert(
            spark, str(tmp_path / "job"), quotes(*BULK_QUOTES)
        ).catch_up(stream_df)
        # The key filter hashes, the corrections and the replaced quotes each contribute 200 shuffle rows.
        assert 600 <= total_shuffle_rows(merged_df) < 700
        assert 600 <= total_shuffle_rows(merged_df.select("name", "average")) < 700
    updated_rows = [
        row | {"id": message["message_id"], "at": message["received_at"]}
        for row, message in zip(CORRECTED_QUOTES, CORRECTIONS)
    ]
    assert_rows(
        merged_df,
        updated_rows + [row | {"id": None, "at": None} for row in BULK_QUOTES[200:]],
    )
