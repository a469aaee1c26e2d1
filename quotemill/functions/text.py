"""Expressions for matching and formatting commodity names."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    trim,
    upper,
    when,
)


def normalize_text(text_col: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text_col))


def normalized_unit() -> Column:
    """Return `unit` trimmed and lowercased, or null if it is missing or empty."""
    return nullif(normalize_text("unit"), lit("")).alias("unit")


def contains_any(text_col: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring. Empty keywords match nothing."""
    escaped_keywords = [re.escape(keyword.lower()) for keyword in keywords if keyword]
    return (
        lower(text_col).rlike("|".join(escaped_keywords))
        if escaped_keywords
        else lit(False)
    )


def title_case(text_col: Column | str) -> Column:
    """Capitalise every run of letters: 'leek(upland)' gives 'Leek(Upland)', which `initcap` does not."""

    def capitalize_segment(segment: Column) -> Column:
        word = concat(upper(left(segment, lit(1))), lower(substr(segment, lit(2))))
        return when(segment.rlike(r"^\p{L}"), word).otherwise(segment)

    segments = regexp_extract_all(text_col, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, capitalize_segment), "")


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
