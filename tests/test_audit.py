"""Tests for download audits: results on edge-case rows and shuffle volume."""

from datetime import date
from itertools import product

import pytest

from quotemill.operators import audit
from quotemill.operators.joins import null_safe_join
from quotemill.schema import QUOTE_VALUES
from tests.support import NAN, assert_rows, day, quote, total_shuffle_rows

MARCH = day("2024-03-01")
NULL_VALUES = dict.fromkeys(QUOTE_VALUES)


def test_reload_diff_shuffles_each_table_once(quotes):
    rows = [
        quote(f"Leek {i}", location=location)
        for i in range(100)
        for location in ("North", None)
    ]
    diff_df = audit.compute_reload_diff(quotes(*rows[1:]), quotes(*rows[:-1]))
    assert total_shuffle_rows(diff_df) == 2 * 199
    assert_rows(
        diff_df.select("name_original", "change_type"),
        [("Leek 0", "removed"), ("Leek 99", "added")],
    )


def test_reload_diff_distinguishes_null_blank_and_boundary_key_values(quotes):
    texts = ["", " ", "  ", "\t", "Leek", " Leek "]
    keys = list(
        product(texts, [None, date.min, day("1970-01-01"), date.max], [None, *texts])
    )
    stored = [
        quote(label, dt, float(price), location)
        for price, (label, dt, location) in enumerate(keys)
    ]
    diff_df = audit.compute_reload_diff(
        quotes(*(row | {"unit": None} for row in stored)), quotes(*stored)
    )
    assert_rows(
        diff_df,
        [
            (*key, "changed", "unit", float(price), float(price))
            for price, key in enumerate(keys)
        ],
    )


def test_reload_diff_handles_null_labels_duplicates_and_null_values(quotes):
    unchanged = [
        quote("Kale", average=NAN),
        quote("Kelp", None, location=None) | NULL_VALUES,
    ]
    raw = [
        quote(None),
        quote(average=12.0),
        quote(),
        quote(),
        quote("Salt", average=-0.0),
        quote("") | NULL_VALUES,
    ]
    stored = [
        quote(None),
        quote(average=9.0),
        quote(type=""),
        quote("Salt", average=0.0),
        quote("Pear") | NULL_VALUES,
    ]
    expected = [
        (None, MARCH, "North", "removed", None, 10.0, None),
        ("", MARCH, "North", "added", None, None, None),
        ("Leek", MARCH, "North", "changed", "maximum,minimum,average", 9.0, 10.0),
        ("Leek", MARCH, "North", "changed", "type", 10.0, 10.0),
        ("Pear", MARCH, "North", "removed", None, None, None),
    ]
    assert_rows(
        audit.compute_reload_diff(
            quotes(*unchanged, *raw), quotes(*unchanged, *stored)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "how, expected", [("inner", [0]), ("anti", [None]), ("full", [None, 0, 1])]
)
def test_null_join_key_does_not_match_non_null_keys(spark, how, expected):
    nullable_df = spark.range(2).selectExpr("nullif(id, 1) AS id")
    assert_rows(
        null_safe_join(nullable_df, spark.range(2), ["id"], how),
        [(key,) for key in expected],
    )
