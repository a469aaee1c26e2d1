"""Brute-force reference implementations used to verify the library's distributed operations."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterable
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

from quotemill.schema import PRICE_COLUMNS, QUOTE_COLUMNS


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def unzip(content: bytes) -> dict[str, bytes] | None:
    """Return a ZIP archive's contents keyed by file name, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_line(line: str) -> dict:
    row = dict.fromkeys(QUOTE_COLUMNS)
    for column, text in zip(QUOTE_COLUMNS, next(csv.reader([line]))):
        if column in PRICE_COLUMNS:
            is_numeric = re.fullmatch(r"NaN|[+-]?(\d+\.?\d*|\.\d+)", text)
            row[column] = float(np.float32(text)) if is_numeric else None
        elif column == "date":
            try:
                row[column] = datetime.strptime(
                    re.split(r"[ T]\d+:", text)[0], "%Y-%m-%d"
                ).date()
            except ValueError:
                row[column] = None
        else:
            row[column] = text or None
    return row


def parse_archive_quotes(archives: Iterable[dict]) -> list[dict]:
    return [
        {"archive_id": archive["archive_id"], "member": member, "line_no": line_no}
        | parse_line(line)
        for archive in archives
        for member, content in (unzip(archive["zip_bytes"]) or {}).items()
        if member.lower().endswith(".csv")
        for line_no, line in enumerate(re.split("\r?\n", content.decode()), 1)
        if line_no > 1 and line.strip(" ")
    ]


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components
