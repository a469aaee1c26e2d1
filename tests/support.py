"""Test helpers for building small tables and comparing results."""

import io
import math
import os
import re
import warnings
import zipfile
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill import settings
from quotemill.schema import QUOTE_COLUMNS, TABLE_SCHEMAS
from quotemill.sources import files

NAN = math.nan
HEADER = ",".join(QUOTE_COLUMNS)

# Low thresholds force small test tables through the large-scale code paths.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: -1,
    settings.GROUP_ROWS.key: 2,
    settings.TILE_NAMES.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# This broadcast limit fits a Bloom filter of a few hundred keys, but not the key hashes themselves.
LOW_BROADCAST_LIMIT_CONF = {
    settings.BROADCAST_BYTES.key: 2_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def require_env_folder(env_var: str) -> str:
    """Return the directory set in an environment variable, or skip the test if it is unset or empty."""
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def quote(
    label="Leek", on="2024-03-01", average=10.0, location="North", **others
) -> dict:
    """Build a valid quote row whose name defaults to its label, with column overrides from `others`."""
    defaults = {"name": label, "unit": "kg", "maximum": average, "minimum": average}
    key_fields = {
        "name_original": label,
        "date": day(on) if isinstance(on, str) else on,
        "location": location,
    }
    return (
        dict.fromkeys(QUOTE_COLUMNS)
        | defaults
        | key_fields
        | {"average": average}
        | others
    )


def make_message(message_id: int, received: str, *args, **others) -> dict:
    return {
        "message_id": message_id,
        "received_at": parse_utc_timestamp(received),
    } | quote(*args, **others)


def make_request(
    request_id: int, commodity=None, budget=None, requested_at="2024-03-01 12:00"
) -> dict:
    method = "GET" if budget is None else "POST"
    values = (request_id, parse_utc_timestamp(requested_at), method, commodity, budget)
    return dict(zip(TABLE_SCHEMAS["dashboard_requests"].names, values))


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            zip_file.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_archive(
    archive_id: int, content: bytes, fetched_at: str = "2024-03-01"
) -> dict:
    values = (
        archive_id,
        f"downloads/{archive_id}.zip",
        parse_utc_timestamp(fetched_at),
        content,
    )
    return dict(zip(TABLE_SCHEMAS["quote_archives"].names, values))


def make_sheet_lines(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet and return the path. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_valid_quotes(data_dir: str, *required_cols: str) -> pd.DataFrame:
    """Read master quotes with a positive, finite average (cast to double) and non-null date and `required_cols`."""
    quotes = pd.read_parquet(f"{data_dir}/master_quotes.parquet").dropna(
        subset=["date", *required_cols]
    )
    quotes = quotes[(quotes["average"] > 0) & (quotes["average"] < math.inf)].astype(
        {"average": float}
    )
    return quotes.assign(
        year=[dt.year for dt in quotes["date"]],
        month_start=[dt.replace(day=1) for dt in quotes["date"]],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def configured(spark, values: dict):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(table_folder: str):
    """Simulate a crash just before a versioned table commit and assert that the block raises."""
    create_text = files.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        if f"/{table_folder}/journal/" in path:
            raise InterruptedError("stopped on purpose")
        create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's executed physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute the DataFrame and return the row count of its largest shuffle."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan.getvalue())),
        default=0,
    )


def total_shuffle_rows(df: DataFrame) -> float:
    """Execute the DataFrame and return the total shuffle rows written. Reused exchanges count once."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([^)]+).*\n.*- Exchange", plan.getvalue()
            ),
        )
    )


def collect_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in table]


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. NaNs compare equal, and floats may differ within `tolerance`."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.5g}" if isinstance(value, float) else str(value) for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query run in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)
