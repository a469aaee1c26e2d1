"""Queries on commodity baskets defined by users' keyword lists."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import baskets
from quotemill.plans.report import export_basket_quotes
from quotemill.queries.fragments import (
    CALENDAR,
    COLUMNS,
    IS_PRODUCE,
    MONTH,
    valid_prices_sql,
)
from quotemill.sources.tables import read_table
from quotemill.workspace import new_job_folder

_KEYWORDS = """(
    SELECT DISTINCT basket, lower(keyword) AS keyword FROM basket_keywords
    WHERE basket IS NOT NULL AND keyword <> '')"""


def _read_quotes_and_keywords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "master_quotes"), read_table(
        spark, data_dir, "basket_keywords"
    )


def common_produce_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and latest quote date of each commodity matching the dashboard's default keywords."""
    return baskets.get_basket_availability(read_table(spark, data_dir, "master_quotes"))


COMMON_PRODUCE_BASKET_SQL = f"""
    SELECT name, count(*) AS quote_count, max(date) AS last_date FROM master_quotes WHERE {IS_PRODUCE} GROUP BY name
"""


def keyword_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities in each basket with their matching keyword and quote counts."""
    return baskets.build_keyword_baskets(*_read_quotes_and_keywords(spark, data_dir))


KEYWORD_BASKETS_SQL = f"""
    SELECT basket, name, count(*)::INTEGER AS keyword_count, quote_count
    FROM (SELECT name, count(*) AS quote_count FROM master_quotes GROUP BY name)
    JOIN {_KEYWORDS} ON contains(lower(name), keyword)
    GROUP BY ALL
"""


def basket_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's available commodities as a comma-separated string."""
    return baskets.summarise_baskets(*_read_quotes_and_keywords(spark, data_dir))


BASKET_SUMMARIES_SQL = f"""
    SELECT basket, count(name)::INTEGER AS name_count,
           coalesce(string_agg(name, ', ' ORDER BY name), '') AS commodities
    FROM (SELECT DISTINCT basket FROM {_KEYWORDS}) LEFT JOIN ({KEYWORD_BASKETS_SQL}) USING (basket)
    GROUP BY basket
"""


def latest_year_basket_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest year's quotes to one directory per basket."""
    return export_basket_quotes(
        *_read_quotes_and_keywords(spark, data_dir),
        new_job_folder(spark, "basket-export"),
    )


LATEST_YEAR_BASKET_QUOTES_SQL = f"""
    SELECT basket, {COLUMNS}, {CALENDAR} FROM master_quotes JOIN ({KEYWORD_BASKETS_SQL}) USING (name)
    WHERE year(date) = (SELECT max(year(date)) FROM master_quotes)
"""


def basket_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per basket."""
    return baskets.compute_basket_price_index(
        *_read_quotes_and_keywords(spark, data_dir)
    )


BASKET_PRICE_INDEX_SQL = f"""
    WITH monthly AS (
        SELECT basket, name_original, location, {MONTH} AS month_start, avg(price) AS price
        FROM {valid_prices_sql("location")} JOIN ({KEYWORD_BASKETS_SQL}) USING (name) GROUP BY ALL),
    links AS (
        SELECT m.basket, m.month_start, count(p.price) AS matched_series,
               coalesce(exp(avg(ln(m.price / p.price))), 1) AS link
        FROM monthly m LEFT JOIN monthly p
          ON m.basket = p.basket AND m.name_original = p.name_original AND m.location = p.location
         AND m.month_start = p.month_start + INTERVAL 1 MONTH
        GROUP BY ALL)
    SELECT *, 100 * product(link) OVER (PARTITION BY basket ORDER BY month_start) AS price_index FROM links
"""
