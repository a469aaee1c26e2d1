"""Stream WARC 1.1 records (ISO 28500) to and from a single file, one chunk at a time."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


def build_record_headers(record: dict, date: str, content_type: str) -> bytes:
    """Build the WARC and HTTP headers of a response or revisit. A revisit's HTTP headers keep the payload length."""
    is_revisit = record["refers_to"] is not None
    http_headers = {
        "Content-Type": content_type,
        "Content-Length": record["payload_bytes"],
    }
    http_headers = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{_escape_uri(record['record_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(record["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_base32(record['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{record['refers_to']}>",
        }
    return _serialize_headers("WARC/1.1", fields) + http_headers


def write_record(
    stream: BinaryIO, headers: bytes, chunks: Iterable[bytes], gzip_level: int
) -> None:
    """Append a record as a separate gzip member."""
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WINDOW)
    stream.write(compressor.compress(headers))
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one or more payload chunks per record in a plain or gzipped file, each with its running digest."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version_line := stream.readline(_MAX_HEADER_BYTES):
            if version_line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, chunk_bytes)
            elif version_line.strip():
                raise CorruptArchiveError(
                    f"Expected a record, found {version_line[:40]!r}"
                )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    record = {
        "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
        "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
    }
    remaining = _parse_int(fields.get("content-length"))
    if remaining is None:
        raise CorruptArchiveError(f"Record {record['record_id']} has no length")
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_header_fields(
            stream, min(remaining, _MAX_HEADER_BYTES)
        )
        remaining -= bytes_read
    is_revisit = record["record_type"] == REVISIT
    declared_digest = re.fullmatch(
        r"sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", ""), re.IGNORECASE
    )
    record["payload_digest"] = declared_digest and declared_digest[1].upper()
    record["payload_bytes"] = (
        _parse_int(http_headers.get("content-length")) if is_revisit else remaining
    )
    # The declared digest cannot be verified if the payload is stored elsewhere, partial or transfer-encoded.
    has_full_payload = not (
        is_revisit or fields.keys() & {"warc-truncated", "warc-segment-number"}
    )
    can_verify = (
        declared_digest and has_full_payload and "transfer-encoding" not in http_headers
    )

    digest = hashlib.sha1()
    for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
        data = stream.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise CorruptArchiveError(f"Record {record['record_id']} is cut off")
        remaining -= len(data)
        digest.update(data)
        running_digest = _base32(digest.digest())
        if can_verify and not remaining and running_digest != record["payload_digest"]:
            raise CorruptArchiveError(
                f"Record {record['record_id']} does not match its digest"
            )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "running_digest": running_digest,
            "data": data,
        }


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line. Return the fields keyed by lowercase name and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.strip().decode(errors="replace")
        if not text:
            break
        if line.startswith((b" ", b"\t")) and name in fields:
            fields[name] = f"{fields[name]} {text}".lstrip(" ")
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.lstrip(" \t")
    return fields, bytes_read


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_uri(uri: str) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), uri)


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"[0-9]{1,18}", text or "") else None
