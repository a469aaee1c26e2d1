"""Jobs that accept valid input and quarantine the rest, with rejection reasons, for manual review."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from quotemill.operators.parsing import quotes_by_header
from quotemill.operators.validation import (
    check_lines,
    check_quotes,
    count_rejections_by_reason,
)
from quotemill.schema import QUOTE_COLUMNS
from quotemill.sources.tables import save_table
from quotemill.workspace import run_concurrently

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The tables written to a job's `accepted` and `quarantine` directories, and the rejection counts by reason."""

    accepted: DataFrame
    quarantined: DataFrame
    reason_counts: dict[str, int]


def quarantine_invalid_quotes(
    raw_quotes: DataFrame, output_dir: str
) -> ValidationResult:
    """Quarantine quotes with missing keys or invalid prices. Each row is written to exactly one output table."""
    return _split_and_write(
        check_quotes(raw_quotes), output_dir, QUOTE_COLUMNS, QUOTE_COLUMNS
    )


def screen_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Quarantine malformed sheet lines as raw text and accept the rest as typed quotes."""
    lineage_columns = ("file_id", "line_no")
    return _split_and_write(
        check_lines(lines),
        output_dir,
        (*lineage_columns, *QUOTE_COLUMNS),
        (*lineage_columns, "line_text"),
    )


def screen_headers(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Accept quotes from sheets whose columns resolve by header name, and list the other files in quarantine."""
    quotes, rejected_files = quotes_by_header(lines)
    reason = when(isnull("header"), "no_header").otherwise("unknown_layout")
    return _write_results(
        quotes, rejected_files.withColumn("reasons", reason), output_dir
    )


def _split_and_write(
    checked: DataFrame,
    output_dir: str,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> ValidationResult:
    is_valid = col("reasons") == ""
    accepted = checked.filter(is_valid).select(*accepted_columns)
    return _write_results(
        accepted,
        checked.filter(~is_valid).select(*quarantined_columns, "reasons"),
        output_dir,
    )


def _write_results(
    accepted: DataFrame, quarantined: DataFrame, output_dir: str
) -> ValidationResult:
    tables = {"accepted": accepted, "quarantine": quarantined}
    accepted, quarantined = run_concurrently(
        accepted.sparkSession,
        lambda name: save_table(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    counts = dict(sorted(count_rejections_by_reason(quarantined).collect()))
    if counts:
        log.warning("Quarantined in %s/quarantine, per reason: %s", output_dir, counts)
    return ValidationResult(accepted, quarantined, counts)
