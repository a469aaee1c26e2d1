"""Read and write WARC archives as a table of record chunks.

For both reads and writes, payloads are represented as rows keyed by record id and chunk number. The writer and
parser hold one chunk at a time, so a record may be larger than a task's memory. Each row read includes the running
SHA-1 of the payload through that chunk.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import task_files
from quotemill.llm.arrays import SLICE_BYTES, iter_text_slices
from quotemill.llm.warc_format import (
    CorruptArchiveError,
    read_chunks,
    build_record_headers,
    write_record,
)
from quotemill.operators.joins import repartition_for_fanout, prepare_lookup
from quotemill.workspace import pin

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20
CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "running_digest": pa.string(),
        "data": pa.binary(),
    }
)
_HEADER_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "sha1": pa.binary(),
        "n_chunks": pa.int64(),
        "data": pa.binary(),
    }
)
_PAGE_URN_PREFIX = "urn:quotemill:page:"
_ROW_BYTES = 512


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_warc`. Return null for any other record id."""
    return regexp_extract(record_id, rf"^{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to `.warc.gz` files and return (file, n_records, n_bytes).

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes the response record and the others become revisit records.
    Duplicate rows produce identical records. Null ids rank lowest. A null or empty URL is written as `about:blank`,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces no files.
    """
    chunks = _split_into_chunks(_build_records(pages, min_revisit_bytes), chunk_bytes)
    return _write_files(
        chunks, folder, "text/html; charset=utf-8", captured_at, file_bytes, gzip_level
    )


def write_chunk_table(
    chunks: DataFrame,
    folder: str,
    content_type: str = "application/octet-stream",
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 3,
) -> DataFrame:
    """Write response records from (record_id, chunk_no, url, data) rows and return a manifest like `write_warc`.

    Use this for payloads too large for a single value. A record's payload is its `data` in ascending `chunk_no`
    order. It is hashed and then written chunk by chunk, and never fully materialized. The URL comes from the first
    chunk. Null data is treated as empty, and rows with a null `record_id` or `chunk_no` are skipped. Rows with the
    same key are deduplicated by keeping the greatest (data, url). Other columns are ignored, and empty input
    produces no files.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return repartition_for_fanout(df, "record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    data = coalesce(col("data").cast("binary"), lit(b"")).alias("data")
    content = struct(data, col("url").cast("string").alias("url")).alias("content")
    valid_chunks = chunks.select(
        col("record_id").cast("string"), col("chunk_no").cast("long"), content
    ).dropna()
    unique_chunks = valid_chunks.groupBy("record_id", "chunk_no").agg(
        F.max("content").alias("content")
    )
    sorted_chunks = pin(
        repartition_and_sort(unique_chunks.select("record_id", "chunk_no", "content.*"))
    )
    # Header chunks have a null chunk_no, so they sort before their record's data chunks.
    header_chunks = sorted_chunks.mapInArrow(
        _build_header_chunks, from_arrow_schema(_HEADER_CHUNK_SCHEMA)
    )
    records = repartition_and_sort(
        header_chunks.unionByName(sorted_chunks, allowMissingColumns=True)
    )
    return _write_files(
        records, folder, content_type, captured_at, file_bytes, gzip_level
    )


def read_warc(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives at the URIs in the `file` column into `CHUNK_SCHEMA` rows.

    Every record has at least one row, and `is_last` marks its final one. `payload_bytes` and `payload_digest`
    describe the full payload as declared in the headers, even for revisit records, whose `data` is empty. Digests
    are base32 SHA-1. A truncated file or digest mismatch fails the job with an error naming the file. Null URIs
    are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in (
            chunk
            for batch in batches
            for uri in batch["file"].to_pylist()
            for chunk in read_file(uri)
        ):
            buffer.append(chunk)
            buffered_bytes += len(chunk["data"]) + _ROW_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)

    def read_file(uri: str) -> Iterator[dict]:
        try:
            with task_files.open_file(uri) as stream:
                yield from (
                    chunk | {"file": uri} for chunk in read_chunks(stream, chunk_bytes)
                )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error

    return repartition_for_fanout(archives.select("file").dropna()).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def _write_files(
    chunks: DataFrame,
    folder: str,
    content_type: str,
    captured_at: datetime | None,
    file_bytes: int,
    gzip_level: int,
) -> DataFrame:
    """Write WARC files. Each record must be `n_chunks` consecutive rows, with its header fields in the first row."""
    uri = task_files.prepare(chunks.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            file_uri = f"{uri}/{task_files.generate_unique_filename('.warc.gz')}"
            n_records = 0
            with task_files.create(file_uri) as stream:
                for n_records, record in enumerate(chain([first_row], rows), 1):
                    record_chunks = chain(
                        [record], islice(rows, record["n_chunks"] - 1)
                    )
                    headers = build_record_headers(record, date, content_type)
                    write_record(
                        stream,
                        headers,
                        (chunk["data"] for chunk in record_chunks),
                        gzip_level,
                    )
                    if stream.tell() >= file_bytes:
                        break
                manifest_entry = {
                    "file": file_uri,
                    "n_records": n_records,
                    "n_bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    return task_files.commit_manifest(
        chunks.mapInArrow(write_partition, "file string, n_records long, n_bytes long"),
        folder,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for rows in iter_text_slices(batch["data"])
        for row in batch[rows].to_pylist()
    )


def _build_header_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one header chunk per record, with empty data and the payload's length and digest."""

    def build_header(chunks: Iterator[dict]) -> dict:
        first_chunk = next(chunks)
        digest, size, n_chunks = hashlib.sha1(), 0, 1
        for chunk in chain([first_chunk], chunks):
            digest.update(chunk["data"])
            size += len(chunk["data"])
            n_chunks += 1
        return first_chunk | {
            "payload_bytes": size,
            "sha1": digest.digest(),
            "n_chunks": n_chunks,
            "data": b"",
        }

    headers = (
        build_header(chunks)
        for _, chunks in groupby(_rows(batches), itemgetter("record_id"))
    )
    while header_batch := list(islice(headers, SLICE_BYTES // _ROW_BYTES)):
        yield pa.RecordBatch.from_pylist(header_batch, _HEADER_CHUNK_SCHEMA)


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one record per page with its id, its digest and, for revisits, the id of the response it refers to."""

    def build_record_id(page_id_col: str) -> Column:
        return format_string(
            f"{_PAGE_URN_PREFIX}%d:%s", page_id_col, left("content", lit(16))
        )

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("content"),
    )
    by_hash = payloads.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content"
    )
    responses = by_hash.agg(
        F.max("page_id").alias("response"), count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = col("response").isNotNull() & ~col("response").eqNullSafe(
        col("page_id")
    )
    return payloads.join(
        prepare_lookup(responses.drop("copies")), "content", "left"
    ).select(
        build_record_id("page_id").alias("record_id"),
        when(is_revisit, build_record_id("response")).alias("refers_to"),
        "url",
        "payload_bytes",
        unhex(sha1("payload")).alias("sha1"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each payload into chunk rows, which stay consecutive within their partition."""
    return (
        records.withColumn(
            "n_chunks",
            greatest(ceil(length("payload") / chunk_bytes), lit(1)).cast("int"),
        )
        .withColumn("chunk_no", explode(sequence(lit(0), col("n_chunks") - 1)))
        .withColumn(
            "data", substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
        )
        .drop("payload")
    )
