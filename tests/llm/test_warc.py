import base64
import gzip
import hashlib
import io
import tracemalloc

import pandas as pd
import pytest

from quotemill.llm import queries
from quotemill.llm.warc import parse_page_id, read_warc, write_chunk_table, write_warc
from quotemill.llm.warc_format import (
    CorruptArchiveError,
    read_chunks,
    build_record_headers,
    write_record,
)
from tests.llm.support import make_df, random_text
from tests.support import LARGE_SCALE_CONF, assert_rows, configured

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "é" + random_text(1, 50_000)
ROWS = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/\r\nWARC-Type: x", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (-2, None, None),
    (3, "", ""),
    (4, "http://d.example/ü", LONG_TEXT),
    *[(5, "http://e.example/", "\r\n\r\nWARC/1.1\r\n")] * 2,
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_archive(*chunks: bytes) -> bytes:
    sha1 = hashlib.sha1(b"".join(chunks)).digest()
    size = sum(map(len, chunks))
    record = {
        "record_id": "urn:x",
        "refers_to": None,
        "url": None,
        "payload_bytes": size,
        "sha1": sha1,
    }
    stream = io.BytesIO()
    write_record(
        stream,
        build_record_headers(record, "2024-01-01T00:00:00Z", "text/html"),
        chunks,
        1,
    )
    return stream.getvalue()


def test_chunked_round_trip_with_running_digests(spark, tmp_path):
    archives_df = write_warc(
        make_df(spark, PAGE_SCHEMA, ROWS),
        str(tmp_path),
        chunk_bytes=1_000,
        file_bytes=500,
    )
    assert archives_df.count() > 2
    chunks_df = read_warc(archives_df, chunk_bytes=70_000).withColumn(
        "page_id", parse_page_id("record_id")
    )
    records_df = chunks_df.where("is_last").select(
        "page_id", parse_page_id("refers_to"), "payload_bytes", "payload_digest"
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    revisit_targets = {1: 7, None: 7, -2: 3}
    assert_rows(
        records_df,
        [
            (page_id, revisit_targets.get(page_id), len(data), digest(data))
            for page_id, data in payloads
        ],
    )

    rows = chunks_df.toArrow().to_pylist()
    reassembled = b""
    for chunk_no, chunk in enumerate(row for row in rows if row["page_id"] == 4):
        reassembled += chunk["data"]
        assert (chunk["chunk_no"], chunk["running_digest"]) == (
            chunk_no,
            digest(reassembled),
        )
    assert reassembled == LONG_TEXT.encode() and chunk_no > 2
    assert {row["data"] for row in rows if row["record_type"] == "revisit"} == {b""}
    assert {row["url"] for row in rows} > {
        "about:blank",
        "http://b.example/%0D%0AWARC-Type:%20x",
        ROWS[5][1],
    }


def test_small_payloads_are_not_deduplicated_with_broadcast_disabled(spark, tmp_path):
    with configured(spark, LARGE_SCALE_CONF):
        chunks_df = read_warc(
            write_warc(
                make_df(spark, PAGE_SCHEMA, ROWS), str(tmp_path), min_revisit_bytes=1
            )
        )
        assert_rows(
            chunks_df.where("record_type = 'revisit'").select(
                parse_page_id("record_id")
            ),
            [(1,), (None,)],
        )


def test_empty_input_writes_no_archives_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert (
        read_warc(write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))).count()
        == 0
    )
    assert not list(tmp_path.glob("*.warc.gz"))
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA, ROWS), str(tmp_path))


def test_write_chunk_table_handles_unordered_rows_duplicates_and_nulls(spark, tmp_path):
    rows = [
        ("urn:a", 10, None, b"three"),
        *[("urn:a", 2, None, b"two ")] * 2,
        ("urn:a", 2, None, b"smaller"),
        ("urn:a", 0, "http://a.example/", b"one "),
        ("urn:a", None, None, b"unnumbered"),
        (None, 0, None, b"unnamed"),
        ("urn:b\r\n", 0, None, None),
    ]
    chunks_df = make_df(
        spark, "record_id string, chunk_no long, url string, data binary", rows
    )
    result_df = read_warc(write_chunk_table(chunks_df, str(tmp_path / "some")))
    expected = [
        ("urn:a", "http://a.example/", b"one two three"),
        ("urn:b%0D%0A", "about:blank", b""),
    ]
    assert_rows(
        result_df.select("record_id", "url", "data", "payload_digest"),
        [(*row, digest(row[2])) for row in expected],
    )
    assert write_chunk_table(chunks_df.limit(0), str(tmp_path / "none")).count() == 0


def test_payload_spanning_partitions_is_written_as_one_record(spark, tmp_path):
    columns = (
        "'urn:large' AS record_id",
        "id AS chunk_no",
        "NULL AS url",
        "repeat(string(id), 10000) AS data",
    )
    archives_df = write_chunk_table(
        spark.range(400, numPartitions=4).selectExpr(*columns), str(tmp_path)
    )
    payload = b"".join(b"%d" % chunk_no * 10_000 for chunk_no in range(400))
    last_chunk_df = (
        read_warc(archives_df)
        .where("is_last")
        .select("payload_bytes", "payload_digest", "running_digest")
    )
    assert_rows(last_chunk_df, [(len(payload), digest(payload), digest(payload))])


def test_reader_does_not_load_full_record_into_memory():
    archive = io.BytesIO(make_warc_archive(*[b"x" * (1 << 20)] * 64))
    tracemalloc.start()
    bytes_read = sum(len(chunk["data"]) for chunk in read_chunks(archive, 1 << 16))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 64 << 20 and peak_memory < 4 << 20


def test_reads_uncompressed_third_party_archives():
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    chunks = list(read_chunks(io.BytesIO(warcinfo * 2), 2))
    assert [(chunk["record_id"], chunk["data"]) for chunk in chunks] == [
        ("urn:a", b"ab"),
        ("urn:a", b"c"),
    ] * 2


def test_corrupt_archives_raise_errors(spark, tmp_path):
    # These archives are intentionally corrupted for this test.
    valid_archive = make_warc_archive(b"payload")
    uncompressed = gzip.decompress(valid_archive)
    for corrupt_archive in (
        valid_archive[:-12],
        uncompressed[:-6],
        uncompressed.replace(b"payload", b"PAYLOAD"),
        b"<html>",
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_chunks(io.BytesIO(corrupt_archive), 4))
    (tmp_path / "cut.warc").write_bytes(uncompressed[:-6])
    with pytest.raises(Exception, match="cut.warc: Record urn:x is cut off"):
        read_warc(
            make_df(spark, "file string", [((tmp_path / "cut.warc").as_uri(),)])
        ).count()


def test_archived_sample_pages_match_reference(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").fillna("")
    expected = []
    for page_id, html, canonical_id in zip(
        pages["page_id"],
        pages["html"],
        pages.groupby("html")["page_id"].transform("max"),
    ):
        type_and_target = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html.encode()), *type_and_target)
        )
    assert_rows(queries.archive_pages(spark, sample_dir).drop("n_chunks"), expected)
