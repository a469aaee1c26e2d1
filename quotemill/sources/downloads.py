"""Download archives from a table of URLs. Downloads run on the executors with limited concurrency."""

import time
import urllib.request
from collections.abc import Iterable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    current_timestamp,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)

from quotemill.workspace import pin


def download_archives(
    urls_df: DataFrame,
    max_connections: int = 8,
    max_attempts: int = 3,
    timeout_seconds: float = 60,
) -> DataFrame:
    """Download each distinct `url` once and return an archive table with an extra `problem` column.

    If every attempt fails, the row has the error in `problem` and null `zip_bytes`. `archive_path` is the URL
    without its query string, which holds the credentials in signed URLs.
    """
    schema = pa.schema(
        {"url": pa.string(), "zip_bytes": pa.binary(), "problem": pa.string()}
    )

    def fetch_with_retries(url: str) -> dict:
        for attempt in range(max_attempts):
            time.sleep(2**attempt - 1)
            try:
                with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                    return {"url": url, "zip_bytes": response.read()}
            except (OSError, HTTPException, ValueError) as error:
                error_message = f"{type(error).__name__}: {getattr(error, 'reason', 'request failed')}"
        return {"url": url, "problem": error_message}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                yield pa.RecordBatch.from_pylist([fetch_with_retries(url)], schema)

    partitioned_df = (
        urls_df.select("url").distinct().repartition(max_connections, "url")
    )
    fetched_df = partitioned_df.mapInArrow(
        fetch_partition, "url string, zip_bytes binary, problem string"
    )
    return pin(
        fetched_df.select(
            shiftrightunsigned(xxhash64("url", current_timestamp()), 1).alias(
                "archive_id"
            ),
            substring_index("url", "?", 1).alias("archive_path"),
            current_timestamp().alias("fetched_at"),
            "zip_bytes",
            "problem",
        )
    )
