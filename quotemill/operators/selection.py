"""Filters and helpers for selecting the quotes used in an analysis."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, make_date, month, year

from quotemill.functions.dates import as_date, month_name
from quotemill.functions.prices import is_usable
from quotemill.functions.text import contains_any
from quotemill.schema import COMMON_PRODUCE


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_valid_prices(quotes: DataFrame, *columns: str) -> DataFrame:
    """Keep quotes with a finite, positive average and no nulls in `date` or `columns`."""
    return filter_not_null(quotes, "date", *columns).filter(is_usable("average"))


def has_rows(df: DataFrame) -> bool:
    """Return whether the DataFrame is non-empty, stopping at the first row."""
    return not df.isEmpty()


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add `year`, `month_num` and the English `month` name of `date`; all are null when the date is null."""
    date_col = as_date("date")
    return df.withColumns(
        {
            "year": year(date_col),
            "month_num": month(date_col),
            "month": month_name(date_col),
        }
    )


def get_latest_year(df: DataFrame) -> DataFrame:
    """Return one row with the `latest_year` in the data, which may be a partial year; null if there are no dates."""
    return df.agg(year(F.max("date")).alias("latest_year"))


def filter_latest_year(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Keep rows dated in the latest year of `source_df`, the table that `df` was derived from."""
    year_start = get_latest_year(source_df).select(
        make_date("latest_year", lit(1), lit(1))
    )
    return df.filter(col("date") >= year_start.scalar())


def filter_by_keywords(
    df: DataFrame, keywords: Iterable[str] = COMMON_PRODUCE
) -> DataFrame:
    """Keep rows whose name contains any keyword, ignoring case: 'Apple' also matches 'Pineapple'."""
    return df.filter(contains_any("name", keywords))


def filter_by_commodity(df: DataFrame, name: str) -> DataFrame:
    """Keep rows whose commodity name equals `name`, ignoring case. Whitespace is not trimmed."""
    return df.filter(lower("name") == lower(lit(name)))


def get_commodity_names(df: DataFrame) -> DataFrame:
    """Return the distinct non-null names, without normalizing case or whitespace."""
    return filter_not_null(df, "name").select("name").distinct()


def count_quotes_by_name(quotes: DataFrame) -> DataFrame:
    """Return the `quote_count` for each distinct non-null name."""
    return (
        filter_not_null(quotes, "name")
        .groupBy("name")
        .agg(count("*").alias("quote_count"))
    )
