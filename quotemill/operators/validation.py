"""Row-level validation. Each check adds `reasons`: a comma-separated list of failed rules, empty for valid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, isnull, least, size, split

from quotemill.functions.fields import typed_quote
from quotemill.functions.prices import finite_or_null
from quotemill.functions.text import join_true_condition_names
from quotemill.operators.parsing import data_lines, positional_fields
from quotemill.schema import PRICE_COLUMNS, QUOTE_COLUMNS


def check_quotes(quotes: DataFrame) -> DataFrame:
    """Check typed quotes for missing keys and invalid prices."""
    high, low, average = (finite_or_null(price) for price in PRICE_COLUMNS)
    rules = {
        "no_label": isnull("name_original"),
        "no_name": isnull("name"),
        "no_date": isnull("date"),
        "missing_price": high.isNull() | low.isNull() | average.isNull(),
        "not_positive": least(high, low, average) <= 0,
        "inverted_range": low > high,
        "average_outside": (low <= high) & ~average.between(low, high),
    }
    return quotes.withColumn("reasons", join_true_condition_names(rules))


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse price sheet data lines into typed columns and flag data that permissive parsing would silently drop."""
    fields = dict(zip(QUOTE_COLUMNS, positional_fields()))
    parsed = data_lines(lines).select("*", *typed_quote(list(fields.values())))

    def is_unparseable(column: str) -> Column:
        return (fields[column] != "") & isnull(column)

    rules = {
        "too_few_fields": size("fields") < len(QUOTE_COLUMNS),
        "too_many_fields": size("fields") > len(QUOTE_COLUMNS),
        "no_label": isnull("name_original"),
        "bad_date": is_unparseable("date"),
        "bad_price": is_unparseable("maximum")
        | is_unparseable("minimum")
        | is_unparseable("average"),
    }
    return parsed.withColumn("reasons", join_true_condition_names(rules)).drop("fields")


def count_rejections_by_reason(rejected: DataFrame) -> DataFrame:
    """Count the rejected rows that fail each rule."""
    return (
        rejected.select(explode(split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .count()
    )
