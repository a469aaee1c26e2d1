import pyarrow as pa
import pytest

from quotemill.functions.dates import as_date, month_name, utc_date
from quotemill.functions.text import contains_any, title_case
from tests.support import assert_rows, day, parse_utc_timestamp


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each key of `cases` to its value."""

    def assert_expression(expression, cases: dict):
        input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
        assert_rows(input_df.select("x", expression.alias("y")), cases.items())

    return assert_expression


def test_title_case_matches_python(check):
    texts = [
        "leek(upland)",
        "4x4BOX",
        " two  words ",
        "farmer's",
        "AÇAÍ",
        "jalapen\u0303o",
        "साग",
        "%",
        "",
    ]
    check(title_case("x"), {text: text.title() for text in texts})


def test_keywords_match_literally_and_ignore_case(check):
    cases = {
        "Pineapple": True,
        "No. 2": True,
        "jalapeño": True,
        "Not 2": False,
        None: None,
    }
    check(contains_any("x", ["APPLE", "o. 2", "EÑO", "", "\\E["]), cases)


def test_date_functions(check):
    check(month_name(as_date("x")), {"2024-09-30": "September", "soon": None})
    check(
        utc_date("x"),
        {
            parse_utc_timestamp(f"{date_str} 23:59:59.5"): day(date_str)
            for date_str in ("2024-03-01", "1969-12-31")
        },
    )
